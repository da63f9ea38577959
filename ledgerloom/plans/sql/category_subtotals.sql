-- March 2024 sums and line counts per registered tenant and category.
WITH l AS (
  SELECT client_id, parent_account, NULLIF(sub_account, '') AS s, NULLIF(child_account, '') AS c,
         SUM(COALESCE(actual, 0)) AS actual, SUM(COALESCE(budget_amount, 0)) AS budget_amount
  FROM ledger_lines
  WHERE client_id IN (SELECT client_id FROM tenants)
    AND txn_date >= DATE '2024-03-01' AND txn_date < DATE '2024-04-01'
  GROUP BY ALL)
SELECT client_id, parent_account, CAST(SUM(actual) AS DECIMAL(28,2)) AS actual,
       CAST(SUM(budget_amount) AS DECIMAL(28,2)) AS budget_amount, COUNT(*) AS line_count
FROM l GROUP BY ALL
