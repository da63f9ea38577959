-- Changes that arrived after a newer change of the same entry.
WITH f AS (SELECT DISTINCT ON (change_id) * FROM comment_feed
           WHERE client_name IS NOT NULL AND entry_id IS NOT NULL)
SELECT a.change_id, a.entry_id, count(*) AS newer_count,
       CAST(floor((epoch_us(a.arrived_at) - epoch_us(a.ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM f a JOIN f b
  ON lower(a.client_name) = lower(b.client_name) AND a.entry_id = b.entry_id AND a.change_id <> b.change_id
 AND b.ts > a.ts AND (b.arrived_at < a.arrived_at OR (b.arrived_at = a.arrived_at AND b.change_id < a.change_id))
GROUP BY a.change_id, a.entry_id, a.arrived_at, a.ts
