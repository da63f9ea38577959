-- Replica rows tied at their entry's newest non-NULL update time.
SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at
FROM (SELECT *, max(updated_at) OVER (PARTITION BY client_id, entry_id) AS newest
      FROM comment_replica WHERE entry_id IS NOT NULL AND updated_at IS NOT NULL)
WHERE updated_at = newest
