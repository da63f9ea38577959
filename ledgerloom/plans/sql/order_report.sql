-- Lines numbered per tenant in root-locale order of their texts.
WITH r AS (
  SELECT client_id, parent_account, NULLIF(sub_account, '') AS sub_account,
         NULLIF(child_account, '') AS child_account, ordering_id,
         row_number() OVER (PARTITION BY client_id, parent_account, NULLIF(sub_account, ''), NULLIF(child_account, '')
                            ORDER BY ordering_id NULLS FIRST, txn_date NULLS FIRST, parent_account NULLS FIRST, entry_id NULLS FIRST) AS scan_no
  FROM ledger_lines),
f AS (SELECT * EXCLUDE (scan_no) FROM r WHERE scan_no = 1)
SELECT *, CAST(row_number() OVER (PARTITION BY client_id ORDER BY
          COALESCE(ordering_id, '') COLLATE en, COALESCE(parent_account, '') COLLATE en,
          COALESCE(sub_account, '') COLLATE en, COALESCE(child_account, '') COLLATE en,
          COALESCE(ordering_id, ''), COALESCE(parent_account, ''), COALESCE(sub_account, ''), COALESCE(child_account, '')) AS INTEGER) AS line_no
FROM f
