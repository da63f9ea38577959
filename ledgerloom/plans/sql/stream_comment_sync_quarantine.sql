-- The distinct changes that cannot be applied, with the first reason that applies.
WITH f AS (SELECT DISTINCT ON (change_id) * FROM comment_feed),
r AS (SELECT f.*, lower(trim(f.op)) AS op_norm,
             EXISTS (SELECT 1 FROM tenants t WHERE lower(t.client_name) = lower(f.client_name)) AS known
      FROM f),
q AS (
  SELECT *, CASE
    WHEN op_norm IS NULL OR op_norm NOT IN ('add', 'revise', 'delete') THEN 'bad_op'
    WHEN COALESCE(client_name, '') = '' OR COALESCE(entry_id, '') = '' OR (op_norm <> 'delete' AND COALESCE(comment_text, '') = '')
      OR (op_norm = 'add' AND COALESCE(created_by, '') = '') THEN 'missing_field'
    WHEN NOT known THEN 'unknown_client' END AS reject_reason
  FROM r)
SELECT change_id, op, client_name, entry_id, comment_text, created_by, ts, arrived_at, reject_reason FROM q
WHERE reject_reason IS NOT NULL
