-- Detail lines, category subtotals and tenant totals for March 2024.
WITH m AS (
  SELECT client_id, parent_account, NULLIF(sub_account, '') AS sub_account, NULLIF(child_account, '') AS child_account,
         COALESCE(actual, 0) AS actual, COALESCE(budget_amount, 0) AS budget_amount
  FROM ledger_lines
  WHERE client_id IN (SELECT client_id FROM tenants)
    AND txn_date >= DATE '2024-03-01' AND txn_date < DATE '2024-04-01')
SELECT client_id, 'detail' AS row_type, parent_account, sub_account, child_account,
       CAST(SUM(actual) AS DECIMAL(28,2)) AS actual, CAST(SUM(budget_amount) AS DECIMAL(28,2)) AS budget_amount
FROM m GROUP BY ALL
UNION ALL
SELECT client_id, 'subtotal', parent_account, NULL, NULL,
       CAST(SUM(actual) AS DECIMAL(28,2)), CAST(SUM(budget_amount) AS DECIMAL(28,2))
FROM m GROUP BY client_id, parent_account
UNION ALL
SELECT t.client_id, 'total', NULL, NULL, NULL,
       CAST(COALESCE(SUM(m.actual), 0) AS DECIMAL(28,2)), CAST(COALESCE(SUM(m.budget_amount), 0) AS DECIMAL(28,2))
FROM tenants t LEFT JOIN m ON m.client_id = t.client_id GROUP BY t.client_id
