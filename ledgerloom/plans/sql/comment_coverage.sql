-- Share of each tenant's monthly report lines that carry a comment.
WITH history AS (
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, entry_id
                                              ORDER BY updated_at DESC NULLS FIRST, comment_id DESC) AS rn
                 FROM entry_comments) WHERE rn = 1),
j AS (
  SELECT l.client_id, CAST(date_trunc('month', l.txn_date) AS DATE) AS month_start, l.parent_account, NULLIF(l.sub_account, '') AS sub_account,
         NULLIF(l.child_account, '') AS child_account, l.ordering_id, l.txn_date, l.entry_id,
         l.actual, l.budget_amount,
         w.comment_id, w.comment_text, w.created_by AS comment_by, w.created_at AS comment_date
  FROM ledger_lines l LEFT JOIN w ON l.client_id = w.client_id AND l.entry_id = w.entry_id
  WHERE l.client_id IN (SELECT client_id FROM tenants)
    AND l.txn_date IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY client_id, month_start, parent_account, sub_account, child_account
                       ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST, entry_id NULLS FIRST) AS scan_no,
    row_number() OVER (PARTITION BY client_id, month_start, parent_account, sub_account, child_account
                       ORDER BY (txn_date IS NULL), ordering_id NULLS FIRST, txn_date) AS date_no,
    row_number() OVER (PARTITION BY client_id, month_start, parent_account, sub_account, child_account
                       ORDER BY (comment_id IS NULL), COALESCE(epoch_us(comment_date), 0) DESC,
                                ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST,
                                entry_id NULLS FIRST) AS com_no
  FROM j),
lines AS (
  SELECT client_id, month_start, parent_account, sub_account, child_account,
         CAST(SUM(COALESCE(actual, 0)) AS DECIMAL(28,2)) AS actual,
         CAST(SUM(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS budget_amount,
         max(CASE WHEN scan_no = 1 THEN entry_id END) AS entry_id,
         max(CASE WHEN scan_no = 1 THEN ordering_id END) AS ordering_id,
         max(CASE WHEN date_no = 1 THEN txn_date END) AS txn_date,
         max(CASE WHEN com_no = 1 THEN comment_text END) AS comment_text,
         max(CASE WHEN com_no = 1 THEN comment_by END) AS comment_by,
         max(CASE WHEN com_no = 1 THEN comment_date END) AS comment_date
  FROM r GROUP BY ALL)
SELECT client_id, month_start,
       CAST(row_number() OVER (PARTITION BY client_id, month_start ORDER BY
          COALESCE(ordering_id, '') COLLATE en, COALESCE(parent_account, '') COLLATE en,
          COALESCE(sub_account, '') COLLATE en, COALESCE(child_account, '') COLLATE en,
          COALESCE(ordering_id, ''), COALESCE(parent_account, ''), COALESCE(sub_account, ''), COALESCE(child_account, '')) AS INTEGER) AS line_no,
       entry_id, ordering_id, parent_account, sub_account, child_account, actual, budget_amount,
       comment_text, comment_by, comment_date, txn_date
FROM lines
)
SELECT client_id, month_start, count(*) AS line_count, count(comment_text) AS commented_lines,
       count(comment_text) / count(*) AS coverage
FROM history GROUP BY ALL
