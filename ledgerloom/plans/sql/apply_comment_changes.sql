-- The comment log after applying every accepted change in (ts, change_id) order per entry.
WITH f AS (SELECT DISTINCT ON (change_id) * FROM comment_feed),
r AS (
  SELECT f.*, lower(trim(f.op)) AS op_norm,
         (SELECT min(t.client_id) FROM tenants t WHERE lower(t.client_name) = lower(f.client_name)) AS cid
  FROM f),
a AS (
  SELECT * FROM r
  WHERE op_norm IN ('add', 'revise', 'delete') AND cid IS NOT NULL
    AND COALESCE(client_name, '') <> '' AND COALESCE(entry_id, '') <> ''
    AND (op_norm = 'delete' OR COALESCE(comment_text, '') <> '')
    AND (op_norm <> 'add' OR COALESCE(created_by, '') <> '')),
d AS (SELECT * FROM a WHERE op_norm = 'delete')
SELECT c.comment_id, c.client_id, c.entry_id, c.comment_text, c.created_by, c.created_at, c.updated_at
FROM entry_comments c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.cid = c.client_id AND d.entry_id = c.entry_id)
UNION ALL
SELECT x.change_id, x.cid, x.entry_id, x.comment_text,
       CASE WHEN x.op_norm = 'revise' THEN 'User' ELSE x.created_by END, x.ts, x.ts
FROM a x
WHERE x.op_norm <> 'delete'
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.cid = x.cid AND d.entry_id = x.entry_id
                  AND (d.ts > x.ts OR (d.ts = x.ts AND d.change_id > x.change_id)))
