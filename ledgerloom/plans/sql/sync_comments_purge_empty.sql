-- Replica after a snapshot sync that also clears registered tenants without comments.
SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at FROM comment_replica
WHERE client_id NOT IN (SELECT client_id FROM tenants)
UNION ALL
SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at FROM entry_comments
WHERE client_id IN (SELECT client_id FROM tenants)
