-- Each report request's status and, if served, the report's size and totals.
WITH q AS (
  SELECT DISTINCT created_by AS email, client_name, CAST(date_trunc('month', ts) AS DATE) AS month_start FROM comment_feed),
e AS (
  SELECT u.user_id, u.email, r.role_name FROM app_users u JOIN access_roles r ON u.role_id = r.role_id WHERE u.is_active),
s AS (
  SELECT q.*, (SELECT min(t.client_id) FROM tenants t WHERE lower(t.client_name) = lower(q.client_name)) AS tenant FROM q),
a AS (
  SELECT s.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM e WHERE e.email = s.email) THEN 401
    WHEN COALESCE(client_name, '') = '' THEN 400
    WHEN NOT EXISTS (SELECT 1 FROM e LEFT JOIN tenant_grants g ON g.user_id = e.user_id AND g.client_id = s.tenant
                     WHERE e.email = s.email AND (e.role_name = 'admin' OR g.user_id IS NOT NULL)) THEN 403
    WHEN tenant IS NULL THEN 404 ELSE 200 END AS status
  FROM s),
l AS (
  SELECT client_id, month_start, count(*) AS line_count, sum(actual) AS total_actual, sum(budget) AS total_budget
  FROM (SELECT client_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
               sum(COALESCE(actual, 0)) AS actual, sum(COALESCE(budget_amount, 0)) AS budget
        FROM ledger_lines WHERE txn_date IS NOT NULL
        GROUP BY client_id, 2, parent_account, NULLIF(sub_account, ''), NULLIF(child_account, ''))
  GROUP BY 1, 2)
SELECT email, client_name, a.month_start, status, CASE WHEN status = 200 THEN tenant END AS client_id,
       CASE WHEN status = 200 THEN COALESCE(line_count, 0) END AS line_count,
       CAST(CASE WHEN status = 200 THEN COALESCE(total_actual, 0) END AS DECIMAL(28,2)) AS total_actual,
       CAST(CASE WHEN status = 200 THEN COALESCE(total_budget, 0) END AS DECIMAL(28,2)) AS total_budget
FROM a LEFT JOIN l ON l.client_id = a.tenant AND l.month_start = a.month_start AND a.status = 200
