-- The March 2024 statement: lines, category subtotals and tenant totals with variance and favorability.
WITH report AS (
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, entry_id
                                              ORDER BY updated_at DESC NULLS FIRST, comment_id DESC) AS rn
                 FROM entry_comments) WHERE rn = 1),
j AS (
  SELECT l.client_id, l.parent_account, NULLIF(l.sub_account, '') AS sub_account,
         NULLIF(l.child_account, '') AS child_account, l.ordering_id, l.txn_date, l.entry_id,
         l.actual, l.budget_amount,
         w.comment_id, w.comment_text, w.created_by AS comment_by, w.created_at AS comment_date
  FROM ledger_lines l LEFT JOIN w ON l.client_id = w.client_id AND l.entry_id = w.entry_id
  WHERE l.client_id IN (SELECT client_id FROM tenants)
    AND l.txn_date >= DATE '2024-03-01' AND l.txn_date < DATE '2024-04-01'),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY client_id, parent_account, sub_account, child_account
                       ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST, entry_id NULLS FIRST) AS scan_no,
    row_number() OVER (PARTITION BY client_id, parent_account, sub_account, child_account
                       ORDER BY (txn_date IS NULL), ordering_id NULLS FIRST, txn_date) AS date_no,
    row_number() OVER (PARTITION BY client_id, parent_account, sub_account, child_account
                       ORDER BY (comment_id IS NULL), COALESCE(epoch_us(comment_date), 0) DESC,
                                ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST,
                                entry_id NULLS FIRST) AS com_no
  FROM j),
lines AS (
  SELECT client_id, parent_account, sub_account, child_account,
         CAST(SUM(COALESCE(actual, 0)) AS DECIMAL(28,2)) AS actual,
         CAST(SUM(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS budget_amount,
         max(CASE WHEN scan_no = 1 THEN entry_id END) AS entry_id,
         max(CASE WHEN scan_no = 1 THEN ordering_id END) AS ordering_id,
         max(CASE WHEN date_no = 1 THEN txn_date END) AS txn_date,
         max(CASE WHEN com_no = 1 THEN comment_text END) AS comment_text,
         max(CASE WHEN com_no = 1 THEN comment_by END) AS comment_by,
         max(CASE WHEN com_no = 1 THEN comment_date END) AS comment_date
  FROM r GROUP BY ALL)
SELECT client_id,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY
          COALESCE(ordering_id, '') COLLATE en, COALESCE(parent_account, '') COLLATE en,
          COALESCE(sub_account, '') COLLATE en, COALESCE(child_account, '') COLLATE en,
          COALESCE(ordering_id, ''), COALESCE(parent_account, ''), COALESCE(sub_account, ''), COALESCE(child_account, '')) AS INTEGER) AS line_no,
       entry_id, ordering_id, parent_account, sub_account, child_account, actual, budget_amount,
       comment_text, comment_by, comment_date, txn_date
FROM lines
),
p AS (
  SELECT client_id, line_no, parent_account, ordering_id,
         TRY_CAST(NULLIF(regexp_extract(ordering_id, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS prefix
  FROM report),
i AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY client_id, parent_account ORDER BY prefix NULLS LAST, line_no) AS INTEGER) AS item_no
  FROM p),
c AS (
  SELECT client_id, parent_account,
         CAST(row_number() OVER (PARTITION BY client_id ORDER BY prefix NULLS LAST,
              (CASE WHEN prefix IS NULL THEN COALESCE(ordering_id, '') ELSE '' END) COLLATE en, line_no) AS INTEGER) AS category_no
  FROM i WHERE item_no = 1)
,
lines AS (
  SELECT r.client_id, 'line' AS row_type, c.category_no, i.item_no, r.line_no, r.parent_account, r.sub_account,
         r.child_account, r.actual, r.budget_amount
  FROM report r JOIN i ON i.client_id = r.client_id AND i.line_no = r.line_no
  JOIN c ON c.client_id = i.client_id AND c.parent_account = i.parent_account),
subs AS (
  SELECT client_id, 'subtotal' AS row_type, category_no, CAST(NULL AS INTEGER) AS item_no, CAST(NULL AS INTEGER) AS line_no,
         parent_account, CAST(NULL AS VARCHAR) AS sub_account, CAST(NULL AS VARCHAR) AS child_account,
         CAST(SUM(actual) AS DECIMAL(28,2)) AS actual, CAST(SUM(budget_amount) AS DECIMAL(28,2)) AS budget_amount
  FROM lines GROUP BY client_id, parent_account, category_no),
tots AS (
  SELECT t.client_id, 'total' AS row_type, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         CAST(COALESCE(SUM(l.actual), 0) AS DECIMAL(28,2)), CAST(COALESCE(SUM(l.budget_amount), 0) AS DECIMAL(28,2))
  FROM tenants t LEFT JOIN lines l ON l.client_id = t.client_id GROUP BY t.client_id),
allrows AS (SELECT * FROM lines UNION ALL SELECT * FROM subs UNION ALL SELECT * FROM tots),
v AS (
  SELECT *, CAST(actual - budget_amount AS DECIMAL(28,2)) AS variance,
         CASE WHEN budget_amount = 0 THEN 0.0
              ELSE CAST(actual - budget_amount AS DOUBLE) * 100.0 / CAST(budget_amount AS DOUBLE) END AS variance_pct,
         CASE WHEN row_type = 'total' THEN NULL
              ELSE (lower(parent_account) LIKE '%income%' OR lower(parent_account) LIKE '%revenue%'
                    OR lower(parent_account) LIKE '%sales%') END AS is_income
  FROM allrows)
SELECT *, CASE WHEN row_type = 'total' THEN actual >= budget_amount
               WHEN is_income THEN variance >= 0 ELSE variance <= 0 END AS is_favorable,
       CASE WHEN variance >= 0 THEN 'up' ELSE 'down' END AS trend
FROM v
