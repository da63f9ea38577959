-- Every ledger row, unchanged.
SELECT * FROM ledger_lines
