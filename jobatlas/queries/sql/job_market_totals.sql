SELECT grouping(job_post_year, country, employment_type, remote)::INT AS totalled,
       job_post_year, country, employment_type, remote, count(*) AS num_of_rows,
       count(DISTINCT job_id) AS num_of_jobs, count(DISTINCT nullif(company_name, 'none')) AS employers
FROM (SELECT *, year(date_posted) AS job_post_year, country_geopy AS country FROM stored_jobs)
GROUP BY CUBE (job_post_year, country, employment_type, remote)
HAVING count(*) > 0
