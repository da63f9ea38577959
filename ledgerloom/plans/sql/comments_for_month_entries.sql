-- Comment versions of entries booked in March 2024 by registered tenants.
SELECT c.* FROM entry_comments c
WHERE EXISTS (SELECT 1 FROM ledger_lines l
              WHERE l.client_id = c.client_id AND l.entry_id = c.entry_id
                AND l.client_id IN (SELECT client_id FROM tenants)
                AND l.txn_date >= DATE '2024-03-01' AND l.txn_date < DATE '2024-04-01')
