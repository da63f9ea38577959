-- First 5 rows per tenant in scan order with date parts and the tenant's row count.
SELECT client_id, CAST(sample_no AS INTEGER) AS sample_no, entry_id, ordering_id, txn_date,
       CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month_no,
       CAST(day(txn_date) AS INTEGER) AS day, total_rows
FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST,
                                   parent_account NULLS FIRST, entry_id NULLS FIRST, sub_account NULLS FIRST,
                                   child_account NULLS FIRST, actual NULLS FIRST, budget_amount NULLS FIRST) AS sample_no,
             count(*) OVER (PARTITION BY client_id) AS total_rows
      FROM ledger_lines)
WHERE sample_no <= 5
