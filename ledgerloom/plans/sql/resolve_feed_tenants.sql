-- Typed tenant names of the feed resolved case-insensitively to tenant ids.
WITH n AS (SELECT DISTINCT client_name FROM comment_feed)
SELECT n.client_name, min(t.client_id) AS client_id, min(t.client_id) IS NOT NULL AS found, count(t.client_id) AS matches
FROM n LEFT JOIN tenants t ON lower(t.client_name) = lower(n.client_name)
GROUP BY n.client_name
