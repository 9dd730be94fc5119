SELECT search_id, count(job_id) AS num_of_jobs, count(*) FILTER (remote = 'true') AS num_remote,
       count(DISTINCT nullif(company_name, 'none')) AS num_of_companies, max(date_posted) AS newest_posted
FROM {{parts/searches}}
LEFT JOIN stored_jobs ON contains(lower(job_location), wanted) AND len([
    term FOR term IN terms IF NOT contains(lower(job_title), term) AND NOT contains(lower(job_description), term)
]) = 0
GROUP BY search_id
