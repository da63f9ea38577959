-- Last login and count of successful logins of active users with a known role.
WITH counted AS (
  SELECT u.user_id, max(l.ts) AS latest, count(*) AS n
  FROM app_users u JOIN access_roles r ON r.role_id = u.role_id
  JOIN login_events l ON l.email = u.email AND l.outcome = 'success'
  WHERE u.is_active GROUP BY u.user_id)
SELECT u.user_id,
       CASE WHEN u.last_login IS NULL THEN c.latest WHEN c.latest IS NULL THEN u.last_login
            ELSE greatest(u.last_login, c.latest) END AS last_login,
       COALESCE(c.n, 0) AS login_count
FROM app_users u LEFT JOIN counted c ON c.user_id = u.user_id
