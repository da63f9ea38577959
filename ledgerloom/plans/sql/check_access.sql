-- Access answer for each requested (email, tenant name) pair under admin_or_grant.
WITH pairs AS (
  SELECT DISTINCT email, client_name FROM admin_requests WHERE email IS NOT NULL AND client_name IS NOT NULL)
SELECT p.email, p.client_name,
  EXISTS (SELECT 1 FROM app_users u JOIN access_roles r ON u.role_id = r.role_id
          WHERE u.email = p.email AND r.role_name = 'admin')
  OR EXISTS (SELECT 1 FROM app_users u JOIN tenant_grants g ON g.user_id = u.user_id
             JOIN tenants t ON t.client_id = g.client_id
             WHERE u.email = p.email AND t.client_name = p.client_name) AS has_access
FROM pairs p
