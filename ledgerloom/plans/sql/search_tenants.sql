-- Tenants whose name or dataset contains the (empty) search term, ignoring case.
SELECT client_id, client_name, dataset, comments_table_name FROM tenants
WHERE contains(lower(client_name), lower('')) OR contains(lower(dataset), lower(''))
