-- Newest version per entry: NULL update time first, then highest comment id.
SELECT client_id, entry_id, comment_id, comment_text, created_by, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY client_id, entry_id
                                   ORDER BY updated_at DESC NULLS FIRST, comment_id DESC) AS rn
      FROM entry_comments)
WHERE rn = 1
