-- Grants of users who cannot use them, with the first reason.
SELECT g.user_id, g.client_id, u.email,
  CASE WHEN u.user_id IS NULL THEN 'unknown_user'
       WHEN r.role_id IS NULL THEN 'no_role'
       WHEN u.is_active = false THEN 'inactive'
       WHEN u.is_active IS NULL THEN 'unknown_status' END AS reason
FROM tenant_grants g
LEFT JOIN app_users u ON u.user_id = g.user_id
LEFT JOIN access_roles r ON r.role_id = u.role_id
WHERE u.user_id IS NULL OR r.role_id IS NULL OR u.is_active IS NULL OR NOT u.is_active
