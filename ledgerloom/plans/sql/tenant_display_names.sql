-- Derived comment table name, display name and staleness of each tenant.
WITH d AS (
  SELECT client_id, client_name, comments_table_name,
         regexp_replace(lower(client_name), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '_', 'g') || '_comments' AS derived_table_name,
         array_to_string(list_transform(string_split(client_name, '_'), lambda x: upper(x[1]) || x[2:]), ' ') AS display_name
  FROM tenants)
SELECT client_id, client_name, derived_table_name, display_name,
       comments_table_name IS DISTINCT FROM derived_table_name AS is_stale
FROM d
