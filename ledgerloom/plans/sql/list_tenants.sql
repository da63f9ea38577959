-- Every tenant of the registry.
SELECT client_id, client_name, dataset, comments_table_name, status FROM tenants
