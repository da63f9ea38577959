-- Pairs allowed under admin_or_grant: admins with every tenant, plus valid grants.
WITH admins AS (
  SELECT u.user_id FROM app_users u JOIN access_roles r ON u.role_id = r.role_id WHERE r.role_name = 'admin'),
p AS (
  SELECT a.user_id, t.client_id, 0 AS k FROM admins a, tenants t
  UNION ALL
  SELECT g.user_id, g.client_id, 1 FROM tenant_grants g
  WHERE g.user_id IN (SELECT user_id FROM app_users) AND g.client_id IN (SELECT client_id FROM tenants))
SELECT user_id, client_id, CASE WHEN min(k) = 0 THEN 'admin' ELSE 'grant' END AS via
FROM p GROUP BY user_id, client_id
