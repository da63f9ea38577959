-- Spellings of categories that differ only in case or white space, with their sums.
WITH s AS (
  SELECT client_id, parent_account,
         lower(regexp_replace(regexp_replace(parent_account, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')) AS merged_name,
         count(*) AS row_count, CAST(sum(COALESCE(actual, 0)) AS DECIMAL(28,2)) AS actual,
         CAST(sum(COALESCE(budget_amount, 0)) AS DECIMAL(28,2)) AS budget_amount
  FROM ledger_lines GROUP BY client_id, parent_account)
SELECT * FROM s QUALIFY count(*) OVER (PARTITION BY client_id, merged_name) > 1
