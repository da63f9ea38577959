-- Parent accounts tagged as income by the keyword test.
SELECT DISTINCT client_id, parent_account,
       (lower(parent_account) LIKE '%income%' OR lower(parent_account) LIKE '%revenue%'
        OR lower(parent_account) LIKE '%sales%') AS is_income
FROM ledger_lines
