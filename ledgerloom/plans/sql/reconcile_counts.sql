-- Row counts per tenant in the log and the replica.
WITH s AS (SELECT client_id, count(*) AS n FROM entry_comments GROUP BY ALL),
     r AS (SELECT client_id, count(*) AS n FROM comment_replica GROUP BY ALL)
SELECT COALESCE(s.client_id, r.client_id) AS client_id, COALESCE(s.n, 0) AS source_rows, COALESCE(r.n, 0) AS replica_rows,
       COALESCE(s.n, 0) = COALESCE(r.n, 0) AS matches
FROM s FULL JOIN r ON s.client_id = r.client_id
