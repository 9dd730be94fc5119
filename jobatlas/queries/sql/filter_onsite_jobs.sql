SELECT id, fetched_at, delivery_id, role, company_name, location, remote
FROM {{parts/current_deliveries}} WHERE NOT remote AND location NOT ILIKE '%remote%'
