-- Active users that have a known role.
SELECT u.user_id, u.email, r.role_name
FROM app_users u JOIN access_roles r ON u.role_id = r.role_id
WHERE u.is_active
