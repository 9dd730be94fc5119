SELECT city, country, count(*) AS num_of_jobs, count(DISTINCT cluster_id) AS vacancies,
       num_of_jobs / vacancies AS jobs_per_vacancy
FROM {{parts/placed_jobs}} JOIN {{same_job_clusters}} USING (job_id)
GROUP BY city, country
