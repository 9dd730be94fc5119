SELECT * FROM (
    SELECT date_posted, job_id, remote, company_name, employment_type, job_title, job_description,
           city_geopy AS job_location, keywords, (SELECT max(date_posted) FROM replica_jobs) AS incremental_value
    FROM stored_jobs
)
WHERE incremental_value IS NULL OR date_posted > incremental_value
