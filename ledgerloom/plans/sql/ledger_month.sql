-- Ledger rows of March 2024, unchanged.
SELECT * FROM ledger_lines
WHERE txn_date >= DATE '2024-03-01' AND txn_date < DATE '2024-04-01'
