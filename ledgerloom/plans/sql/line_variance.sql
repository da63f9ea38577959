-- Variance per line, in amount and as a percentage of the signed budget.
WITH l AS (
  SELECT client_id, parent_account, NULLIF(sub_account, '') AS sub_account, NULLIF(child_account, '') AS child_account,
         CAST(SUM(COALESCE(actual, 0)) AS DECIMAL(28,2)) AS actual,
         CAST(SUM(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS budget_amount
  FROM ledger_lines GROUP BY ALL)
SELECT *, CAST(actual - budget_amount AS DECIMAL(28,2)) AS variance,
       CASE WHEN budget_amount = 0 THEN 0.0
            ELSE CAST(actual - budget_amount AS DOUBLE) * 100.0 / CAST(budget_amount AS DOUBLE) END AS variance_pct
FROM l
