-- First row in scan order per line, and the first row that has a date.
WITH r AS (
  SELECT client_id, parent_account, NULLIF(sub_account, '') AS sub_account,
         NULLIF(child_account, '') AS child_account, entry_id, ordering_id, txn_date,
         row_number() OVER (PARTITION BY client_id, parent_account, NULLIF(sub_account, ''), NULLIF(child_account, '')
                            ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST, entry_id NULLS FIRST) AS scan_no,
         row_number() OVER (PARTITION BY client_id, parent_account, NULLIF(sub_account, ''), NULLIF(child_account, '')
                            ORDER BY (txn_date IS NULL), ordering_id NULLS FIRST, txn_date) AS date_no
  FROM ledger_lines)
SELECT client_id, parent_account, sub_account, child_account,
       max(CASE WHEN scan_no = 1 THEN entry_id END) AS entry_id,
       max(CASE WHEN scan_no = 1 THEN ordering_id END) AS ordering_id,
       max(CASE WHEN date_no = 1 THEN txn_date END) AS txn_date
FROM r GROUP BY ALL
