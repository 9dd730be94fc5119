SELECT id, delivery_id, role, company_name, location, remote, url
FROM {{parts/current_deliveries}}
WHERE (contains(lower(role), 'data') OR contains(lower(text), 'data'))
  AND (contains(lower(role), 'engineer') OR contains(lower(text), 'engineer'))
