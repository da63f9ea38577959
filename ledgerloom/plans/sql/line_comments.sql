-- Per line, of its entries' newest versions, the one created last.
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, entry_id
                                              ORDER BY updated_at DESC NULLS FIRST, comment_id DESC) AS rn
                 FROM entry_comments) WHERE rn = 1),
j AS (
  SELECT l.client_id, l.parent_account, NULLIF(l.sub_account, '') AS sub_account,
         NULLIF(l.child_account, '') AS child_account, l.ordering_id, l.txn_date, l.entry_id,
         w.comment_id, w.comment_text, w.created_by AS comment_by, w.created_at AS comment_date
  FROM ledger_lines l LEFT JOIN w ON l.client_id = w.client_id AND l.entry_id = w.entry_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, parent_account, sub_account, child_account
                               ORDER BY (comment_id IS NULL), COALESCE(epoch_us(comment_date), 0) DESC,
                                        ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST,
                                        entry_id NULLS FIRST) AS k
  FROM j)
SELECT client_id, parent_account, sub_account, child_account,
       max(CASE WHEN k = 1 THEN comment_id END) AS comment_id,
       max(CASE WHEN k = 1 THEN comment_text END) AS comment_text,
       max(CASE WHEN k = 1 THEN comment_by END) AS comment_by,
       max(CASE WHEN k = 1 THEN comment_date END) AS comment_date
FROM r GROUP BY ALL
