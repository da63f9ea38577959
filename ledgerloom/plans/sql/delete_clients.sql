-- Grants left after deleting the requested tenants.
SELECT g.* FROM tenant_grants g
WHERE g.client_id NOT IN (SELECT t.client_id FROM tenants t
                          JOIN admin_requests q ON q.action = 'delete_client' AND q.client_id = t.client_id)
