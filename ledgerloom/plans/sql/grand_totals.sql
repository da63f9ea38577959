-- March 2024 totals per registered tenant, zero without rows.
SELECT t.client_id,
       CAST(COALESCE(SUM(COALESCE(l.actual, 0)), 0) AS DECIMAL(28,2)) AS total_actual,
       CAST(COALESCE(SUM(COALESCE(l.budget_amount, 0)), 0) AS DECIMAL(28,2)) AS total_budget
FROM tenants t LEFT JOIN ledger_lines l
  ON l.client_id = t.client_id AND l.txn_date >= DATE '2024-03-01' AND l.txn_date < DATE '2024-04-01'
GROUP BY t.client_id
