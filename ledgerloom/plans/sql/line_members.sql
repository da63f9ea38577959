-- Entry ids and non-NULL dates behind each line, in scan order, repeats kept.
SELECT client_id, parent_account, NULLIF(sub_account, '') AS sub_account, NULLIF(child_account, '') AS child_account,
  list(entry_id ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST, entry_id NULLS FIRST) AS entry_ids,
  COALESCE(list(txn_date ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST, entry_id NULLS FIRST)
           FILTER (WHERE txn_date IS NOT NULL), []) AS txn_dates
FROM ledger_lines GROUP BY ALL
