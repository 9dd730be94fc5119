SELECT * EXCLUDE (company_num_employees, logo, url, source) RENAME (city_geopy AS city, country_geopy AS country)
FROM stored_jobs
