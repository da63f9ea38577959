-- Newest dated version per entry; versions without an update time are ignored.
SELECT client_id, entry_id, comment_id, comment_text, created_by, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY client_id, entry_id ORDER BY updated_at DESC, comment_id DESC) AS rn
      FROM entry_comments WHERE updated_at IS NOT NULL)
WHERE rn = 1
