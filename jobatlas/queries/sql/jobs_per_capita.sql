SELECT city, country, population, count(*) AS num_of_jobs,
       CASE WHEN population > 0 THEN 100000 * count(*) / population END AS jobs_per_100k
FROM {{parts/city_postings}} WHERE job_id IS NOT NULL
GROUP BY city, country, population
