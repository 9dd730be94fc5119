SELECT city, country, population, count(*) AS num_of_jobs,
       row_number() OVER (ORDER BY count(*) DESC, rank)::INT AS position
FROM {{parts/city_postings}} WHERE job_id IS NOT NULL
GROUP BY city, country, population, rank
QUALIFY position <= 10
