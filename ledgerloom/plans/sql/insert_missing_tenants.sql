-- Tenants after an idempotent load of the registration requests.
WITH q AS (
  SELECT *, regexp_replace(lower(client_name), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '_', 'g') || '_comments' AS tname
  FROM admin_requests WHERE action = 'register_client'),
v AS (
  SELECT *, row_number() OVER (PARTITION BY tname ORDER BY ts, request_id) AS k FROM q
  WHERE client_name IS NOT NULL AND client_name <> '' AND dataset IS NOT NULL AND dataset <> ''
    AND client_name NOT IN (SELECT client_name FROM tenants)
    AND tname NOT IN (SELECT comments_table_name FROM tenants))
SELECT * FROM tenants
UNION ALL
SELECT request_id, client_name, dataset, tname, CAST(NULL AS VARCHAR), ts, ts FROM v WHERE k = 1
