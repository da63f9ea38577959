-- Every ledger row numbered within its account line in scan order, with running sums.
WITH l AS (SELECT * REPLACE (NULLIF(sub_account, '') AS sub_account, NULLIF(child_account, '') AS child_account) FROM ledger_lines)
SELECT client_id, parent_account, sub_account, child_account, row_number() OVER w AS posting_no,
       entry_id, ordering_id, txn_date, actual, budget_amount,
       CAST(sum(COALESCE(actual, 0)) OVER w AS DECIMAL(28,2)) AS running_actual,
       CAST(sum(COALESCE(budget_amount, 0)) OVER w AS DECIMAL(28,2)) AS running_budget
FROM l
WINDOW w AS (PARTITION BY client_id, parent_account, sub_account, child_account
             ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST, entry_id NULLS FIRST,
                      actual NULLS FIRST, budget_amount NULLS FIRST ROWS UNBOUNDED PRECEDING)
