-- Sums and row count per tenant and account path, '' read as NULL.
SELECT client_id, parent_account,
       NULLIF(sub_account, '') AS sub_account,
       NULLIF(child_account, '') AS child_account,
       CAST(SUM(COALESCE(actual, 0)) AS DECIMAL(28,2)) AS actual,
       CAST(SUM(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS budget_amount,
       COUNT(*) AS row_count
FROM ledger_lines
GROUP BY ALL
