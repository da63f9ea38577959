-- Users after the create requests: first request per new email, role by exact name.
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY ts, request_id) AS k
  FROM admin_requests WHERE action = 'create_user' AND email IS NOT NULL AND email <> ''),
added AS (
  SELECT q.request_id AS user_id, q.email, q.first_name, q.last_name, r.role_id, true AS is_active,
         CAST(NULL AS TIMESTAMPTZ) AS last_login, q.ts AS created_at, q.ts AS updated_at
  FROM q LEFT JOIN access_roles r ON r.role_name = q.role_name
  WHERE q.k = 1 AND q.email NOT IN (SELECT email FROM app_users))
SELECT * FROM app_users UNION ALL SELECT * FROM added
