SELECT * FROM replica_jobs ANTI JOIN stored_jobs USING (job_id, job_title)
UNION ALL BY NAME
SELECT job_id, job_title, company_name, employment_type, city_geopy AS job_location, remote,
       job_description, date_posted, keywords
FROM stored_jobs
