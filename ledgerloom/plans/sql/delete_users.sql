-- Users left after the delete requests; users holding grants stay.
SELECT user_id, email, first_name, last_name, role_id, is_active FROM app_users u
WHERE NOT (u.email IN (SELECT email FROM admin_requests WHERE action = 'delete_user' AND email IS NOT NULL)
           AND u.user_id NOT IN (SELECT user_id FROM tenant_grants))
