-- Comment versions with entry ids led back to the only ledger entry that differs in case or outer white space.
WITH e AS (SELECT DISTINCT client_id, entry_id,
                  lower(regexp_replace(entry_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS loose FROM ledger_lines),
c AS (SELECT *, lower(regexp_replace(entry_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS loose FROM entry_comments),
g AS (SELECT client_id, loose, count(*) AS n, min(entry_id) AS entry FROM e GROUP BY 1, 2),
r AS (SELECT c.*, g.entry, CASE WHEN x.entry_id IS NOT NULL THEN 'linked' WHEN g.n = 1 THEN 'relinked'
                                WHEN g.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS repair
      FROM c LEFT JOIN e x ON x.client_id = c.client_id AND x.entry_id = c.entry_id
             LEFT JOIN g ON g.client_id = c.client_id AND g.loose = c.loose)
SELECT comment_id, client_id, CASE WHEN repair = 'relinked' THEN entry ELSE entry_id END AS entry_id,
       comment_text, created_by, created_at, updated_at, entry_id AS old_entry_id, repair
FROM r
