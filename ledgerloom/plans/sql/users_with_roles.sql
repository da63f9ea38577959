-- Users with a known role, with its name.
SELECT u.user_id, u.email, u.first_name, u.last_name, u.role_id, r.role_name, u.is_active, u.last_login
FROM app_users u JOIN access_roles r ON u.role_id = r.role_id
