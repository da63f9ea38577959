-- Users after the update requests: last usable value per field, unknown role names clear the role.
WITH q AS (
  SELECT *, strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || '|' || request_id AS pos
  FROM admin_requests WHERE action = 'update_user'
    AND (COALESCE(first_name, '') <> '' OR COALESCE(last_name, '') <> '' OR COALESCE(role_name, '') <> '')),
p AS (
  SELECT email,
         arg_max(first_name, pos) FILTER (WHERE COALESCE(first_name, '') <> '') AS fn,
         arg_max(last_name, pos) FILTER (WHERE COALESCE(last_name, '') <> '') AS ln,
         arg_max(role_name, pos) FILTER (WHERE COALESCE(role_name, '') <> '') AS rn,
         max(ts) AS ts
  FROM q GROUP BY email)
SELECT u.user_id, u.email, COALESCE(p.fn, u.first_name) AS first_name, COALESCE(p.ln, u.last_name) AS last_name,
       CASE WHEN p.rn IS NOT NULL THEN r.role_id ELSE u.role_id END AS role_id, u.is_active,
       COALESCE(p.ts, u.updated_at) AS updated_at
FROM app_users u LEFT JOIN p ON p.email = u.email LEFT JOIN access_roles r ON r.role_name = p.rn
