-- Replication status per tenant id in the registry, the log or the replica.
WITH s AS (SELECT client_id, count(*) AS n FROM entry_comments GROUP BY ALL),
     r AS (SELECT client_id, count(*) AS n FROM comment_replica GROUP BY ALL),
     ids AS (SELECT client_id FROM tenants UNION SELECT client_id FROM s UNION SELECT client_id FROM r),
     a AS (SELECT ids.client_id, t.client_name, t.client_id IS NOT NULL AS is_registered,
                  COALESCE(s.n, 0) AS source_rows, COALESCE(r.n, 0) AS replica_rows
           FROM ids LEFT JOIN tenants t ON t.client_id = ids.client_id
           LEFT JOIN s ON s.client_id = ids.client_id LEFT JOIN r ON r.client_id = ids.client_id)
SELECT *, CASE WHEN NOT is_registered THEN 'unregistered'
               WHEN source_rows = 0 AND replica_rows = 0 THEN 'empty'
               WHEN source_rows = 0 THEN 'stale_replica'
               WHEN replica_rows = 0 THEN 'not_synced'
               WHEN source_rows = replica_rows THEN 'in_sync'
               ELSE 'count_mismatch' END AS status
FROM a
