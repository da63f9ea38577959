-- March 2024 and January-to-March 2024 sums per registered tenant and category.
SELECT client_id, parent_account,
  CAST(SUM(CASE WHEN txn_date >= DATE '2024-03-01' THEN COALESCE(actual, 0) ELSE 0 END) AS DECIMAL(28,2)) AS month_actual,
  CAST(SUM(CASE WHEN txn_date >= DATE '2024-03-01' THEN COALESCE(budget_amount, 0) ELSE 0 END) AS DECIMAL(28,2)) AS month_budget,
  CAST(SUM(COALESCE(actual, 0)) AS DECIMAL(28,2)) AS ytd_actual,
  CAST(SUM(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS ytd_budget,
  CAST(SUM(COALESCE(actual, 0)) - SUM(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS ytd_variance
FROM ledger_lines
WHERE client_id IN (SELECT client_id FROM tenants)
  AND txn_date >= DATE '2024-01-01' AND txn_date < DATE '2024-04-01'
GROUP BY ALL
