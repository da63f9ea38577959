-- Versions with no exact ledger entry, flagging trim and case near misses.
SELECT c.comment_id, c.client_id, c.entry_id,
       EXISTS (SELECT 1 FROM ledger_lines l
               WHERE l.client_id = c.client_id
                 AND lower(regexp_replace(l.entry_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.entry_id, '^\s+|\s+$', '', 'g'))) AS near_match
FROM entry_comments c
WHERE NOT EXISTS (SELECT 1 FROM ledger_lines l WHERE l.client_id = c.client_id AND l.entry_id = c.entry_id)
