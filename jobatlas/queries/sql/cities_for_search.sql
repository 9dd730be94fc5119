SELECT city, country, population, count(*) AS num_of_jobs, count(DISTINCT nullif(company_name, 'none')) AS employers,
       100000 * count(*) / population AS jobs_per_100k
FROM {{parts/city_postings}}
WHERE population > 0 AND remote <> 'true'
  AND (job_title ILIKE '%data%' OR job_description ILIKE '%data%')
  AND (job_title ILIKE '%engineer%' OR job_description ILIKE '%engineer%')
GROUP BY city, country, population
