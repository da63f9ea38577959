-- Not-null, unique and reference violations of the registry and comment tables.
WITH nn AS (
  SELECT 'tenants' AS table_name, 'not_null:client_id' AS rule, count(*) FILTER (WHERE client_id IS NULL) AS n FROM tenants
  UNION ALL SELECT 'tenants', 'not_null:client_name', count(*) FILTER (WHERE client_name IS NULL) FROM tenants
  UNION ALL SELECT 'tenants', 'not_null:dataset', count(*) FILTER (WHERE dataset IS NULL) FROM tenants
  UNION ALL SELECT 'tenants', 'not_null:comments_table_name', count(*) FILTER (WHERE comments_table_name IS NULL) FROM tenants
  UNION ALL SELECT 'access_roles', 'not_null:role_id', count(*) FILTER (WHERE role_id IS NULL) FROM access_roles
  UNION ALL SELECT 'access_roles', 'not_null:role_name', count(*) FILTER (WHERE role_name IS NULL) FROM access_roles
  UNION ALL SELECT 'app_users', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM app_users
  UNION ALL SELECT 'app_users', 'not_null:email', count(*) FILTER (WHERE email IS NULL) FROM app_users
  UNION ALL SELECT 'tenant_grants', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM tenant_grants
  UNION ALL SELECT 'tenant_grants', 'not_null:client_id', count(*) FILTER (WHERE client_id IS NULL) FROM tenant_grants
  UNION ALL SELECT 'entry_comments', 'not_null:comment_id', count(*) FILTER (WHERE comment_id IS NULL) FROM entry_comments
  UNION ALL SELECT 'entry_comments', 'not_null:entry_id', count(*) FILTER (WHERE entry_id IS NULL) FROM entry_comments
  UNION ALL SELECT 'entry_comments', 'not_null:comment_text', count(*) FILTER (WHERE comment_text IS NULL) FROM entry_comments
  UNION ALL SELECT 'entry_comments', 'not_null:created_by', count(*) FILTER (WHERE created_by IS NULL) FROM entry_comments),
uq AS (
  SELECT 'tenants' AS table_name, 'unique:client_id' AS rule, client_id AS key_value, count(*) AS n FROM tenants WHERE client_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'tenants', 'unique:client_name', client_name, count(*) FROM tenants WHERE client_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'tenants', 'unique:comments_table_name', comments_table_name, count(*) FROM tenants WHERE comments_table_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'access_roles', 'unique:role_id', role_id, count(*) FROM access_roles WHERE role_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'access_roles', 'unique:role_name', role_name, count(*) FROM access_roles WHERE role_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'app_users', 'unique:user_id', user_id, count(*) FROM app_users WHERE user_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'app_users', 'unique:email', email, count(*) FROM app_users WHERE email IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'entry_comments', 'unique:comment_id', comment_id, count(*) FROM entry_comments WHERE comment_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'tenant_grants', 'unique:user_id|client_id', user_id || '|' || client_id, count(*) FROM tenant_grants
            WHERE user_id IS NOT NULL AND client_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1),
rf AS (
  SELECT 'app_users' AS table_name, 'ref:role_id' AS rule, role_id AS key_value, count(*) AS n FROM app_users
   WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM access_roles WHERE role_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'tenant_grants', 'ref:user_id', user_id, count(*) FROM tenant_grants
   WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'tenant_grants', 'ref:client_id', client_id, count(*) FROM tenant_grants
   WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM tenants WHERE client_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'ledger_lines', 'ref:client_id', client_id, count(*) FROM ledger_lines
   WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM tenants WHERE client_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'entry_comments', 'ref:client_id', client_id, count(*) FROM entry_comments
   WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM tenants WHERE client_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'comment_replica', 'ref:client_id', client_id, count(*) FROM comment_replica
   WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM tenants WHERE client_id IS NOT NULL) GROUP BY 3)
SELECT table_name, rule, CAST(NULL AS VARCHAR) AS key_value, n FROM nn WHERE n > 0
UNION ALL SELECT * FROM uq
UNION ALL SELECT * FROM rf
