SELECT city, country, row_number() OVER (PARTITION BY city, country ORDER BY count(*) DESC, job_title)::INT AS position,
       job_title, count(*) AS num_of_jobs, count(*) / sum(count(*)) OVER (PARTITION BY city, country) AS share
FROM {{parts/placed_jobs}} WHERE job_title NOT IN ('none', '')
GROUP BY city, country, job_title
QUALIFY position <= 3
