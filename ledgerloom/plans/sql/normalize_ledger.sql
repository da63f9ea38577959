-- Raw ledger rows coerced to the report's line shape.
SELECT client_id,
       COALESCE(entry_id, '') AS entry_id,
       COALESCE(ordering_id, '') AS ordering_id,
       txn_date,
       COALESCE(parent_account, '') AS parent_account,
       NULLIF(sub_account, '') AS sub_account,
       NULLIF(child_account, '') AS child_account,
       CAST(COALESCE(actual, 0) AS DECIMAL(18,2)) AS actual,
       CAST(COALESCE(budget_amount, 0) AS DECIMAL(18,2)) AS budget_amount
FROM ledger_lines
