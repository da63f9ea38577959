-- Versions, distinct entries and authors per tenant and month of the last change.
SELECT client_id, CAST(date_trunc('month', COALESCE(updated_at, created_at)) AS DATE) AS month_start,
       count(*) AS versions, count(DISTINCT entry_id) AS entries, count(DISTINCT created_by) AS authors
FROM entry_comments WHERE COALESCE(updated_at, created_at) IS NOT NULL
GROUP BY ALL
