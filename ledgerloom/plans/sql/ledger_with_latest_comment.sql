-- March 2024 ledger rows with their entry's newest comment version.
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, entry_id
                                              ORDER BY updated_at DESC NULLS FIRST, comment_id DESC) AS rn
                 FROM entry_comments) WHERE rn = 1)
SELECT l.*, w.comment_id, w.comment_text, w.created_by AS comment_by, w.created_at AS comment_date
FROM ledger_lines l LEFT JOIN w ON l.client_id = w.client_id AND l.entry_id = w.entry_id
WHERE l.txn_date >= DATE '2024-03-01' AND l.txn_date < DATE '2024-04-01'
