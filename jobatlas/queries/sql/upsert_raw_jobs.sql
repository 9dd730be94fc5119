SELECT id, role, company_name, company_num_employees, employment_type, location, remote::VARCHAR AS remote,
       logo, url, text, date_posted, to_json(keywords)::VARCHAR AS keywords, source
FROM {{parts/current_deliveries}}
