-- Replica after a snapshot sync: published tenants replaced, others kept.
WITH pub AS (SELECT DISTINCT client_id FROM entry_comments WHERE client_id IN (SELECT client_id FROM tenants))
SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at FROM comment_replica
WHERE client_id NOT IN (SELECT client_id FROM pub)
UNION ALL
SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at FROM entry_comments
WHERE client_id IN (SELECT client_id FROM pub)
