-- Comment versions that the log and the replica hold a different number of times.
SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at,
       count(*) FILTER (side = 's') AS source_rows, count(*) FILTER (side = 'r') AS replica_rows
FROM (SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at, 's' AS side FROM entry_comments
      UNION ALL
      SELECT client_id, entry_id, comment_text, created_by, created_at, updated_at, 'r' FROM comment_replica)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) FILTER (side = 's') <> count(*) FILTER (side = 'r')
