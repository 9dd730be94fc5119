-- What analysts see of a clean posting.
SELECT date_posted, job_id, remote, city_geopy AS city, country_geopy AS country,
       company_name, employment_type, job_title, job_description, job_location, keywords
FROM {jobs_clean}
