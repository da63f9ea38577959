-- Outcome of every distinct change of the feed.
WITH f AS (SELECT DISTINCT ON (change_id) * FROM comment_feed),
r AS (
  SELECT f.*, lower(trim(f.op)) AS op_norm,
         (SELECT min(t.client_id) FROM tenants t WHERE lower(t.client_name) = lower(f.client_name)) AS cid
  FROM f),
v AS (
  SELECT *, CASE
    WHEN op_norm IS NULL OR op_norm NOT IN ('add', 'revise', 'delete') THEN 'bad_op'
    WHEN COALESCE(client_name, '') = '' OR COALESCE(entry_id, '') = ''
      OR (op_norm <> 'delete' AND COALESCE(comment_text, '') = '')
      OR (op_norm = 'add' AND COALESCE(created_by, '') = '') THEN 'missing_field'
    WHEN cid IS NULL THEN 'unknown_client' END AS reject_reason
  FROM r),
a AS (SELECT * FROM v WHERE reject_reason IS NULL),
p AS (
  SELECT c.*,
    (SELECT max_by(d.change_id, (d.ts, d.change_id)) FROM a d
      WHERE d.op_norm = 'delete' AND d.cid = c.cid AND d.entry_id = c.entry_id
        AND (d.ts < c.ts OR (d.ts = c.ts AND d.change_id < c.change_id))) AS prev_delete
  FROM a c),
q AS (
  SELECT p.*,
    CASE WHEN prev_delete IS NULL THEN
      (SELECT count(*) FROM entry_comments s WHERE s.client_id = p.cid AND s.entry_id = p.entry_id)
      + (SELECT count(*) FROM a x WHERE x.op_norm <> 'delete' AND x.cid = p.cid AND x.entry_id = p.entry_id
           AND (x.ts < p.ts OR (x.ts = p.ts AND x.change_id < p.change_id)))
    ELSE
      (SELECT count(*) FROM a x, a dd WHERE dd.change_id = p.prev_delete AND x.op_norm <> 'delete'
           AND x.cid = p.cid AND x.entry_id = p.entry_id
           AND (x.ts < p.ts OR (x.ts = p.ts AND x.change_id < p.change_id))
           AND (x.ts > dd.ts OR (x.ts = dd.ts AND x.change_id > dd.change_id)))
    END AS present
  FROM p)
SELECT v.change_id, v.cid AS client_id,
  CASE WHEN v.reject_reason IS NOT NULL THEN 'rejected'
       WHEN q.op_norm = 'add' THEN 'created'
       WHEN q.op_norm = 'revise' THEN CASE WHEN q.present > 0 THEN 'revised' ELSE 'created' END
       ELSE CASE WHEN q.present > 0 THEN 'deleted' ELSE 'not_found' END END AS outcome,
  v.reject_reason,
  CASE WHEN q.op_norm = 'delete' THEN q.present END AS deleted_count
FROM v LEFT JOIN q ON q.change_id = v.change_id
