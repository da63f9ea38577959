-- Favorability and trend per line from its variance and the income test.
WITH l AS (
  SELECT client_id, parent_account, NULLIF(sub_account, '') AS sub_account, NULLIF(child_account, '') AS child_account,
         CAST(SUM(COALESCE(actual, 0)) - SUM(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS variance
  FROM ledger_lines GROUP BY ALL),
c AS (
  SELECT *, (lower(parent_account) LIKE '%income%' OR lower(parent_account) LIKE '%revenue%'
             OR lower(parent_account) LIKE '%sales%') AS is_income FROM l)
SELECT *, CASE WHEN is_income THEN variance >= 0 ELSE variance <= 0 END AS is_favorable,
       CASE WHEN variance >= 0 THEN 'up' ELSE 'down' END AS trend
FROM c
