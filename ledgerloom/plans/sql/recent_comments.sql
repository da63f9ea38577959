-- The 10 most recently updated versions per tenant.
SELECT client_id, CAST(recency_no AS INTEGER) AS recency_no, comment_id, entry_id, comment_text, created_by, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS FIRST, comment_id DESC) AS recency_no
      FROM entry_comments)
WHERE recency_no <= 10
