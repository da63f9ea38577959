-- Ledger rows stored more than once, and what the further copies add.
SELECT *, CAST((copies - 1) * COALESCE(actual, 0) AS DECIMAL(28,2)) AS extra_actual,
       CAST((copies - 1) * COALESCE(budget_amount, 0) AS DECIMAL(28,2)) AS extra_budget
FROM (SELECT client_id, entry_id, ordering_id, txn_date, parent_account, sub_account, child_account, actual, budget_amount,
             count(*) AS copies
      FROM ledger_lines GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9)
WHERE copies > 1
