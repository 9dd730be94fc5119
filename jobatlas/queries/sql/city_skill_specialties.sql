WITH jobs AS (
    SELECT *, count(*) OVER (PARTITION BY city, country) AS place_jobs, count(*) OVER () AS all_jobs
    FROM {{parts/placed_jobs}}
)
SELECT city, country, keyword, count(*) AS num_of_jobs,
       count(*) * all_jobs / (place_jobs * sum(count(*)) OVER (PARTITION BY keyword)) AS quotient
FROM jobs JOIN {{parts/job_keywords}} USING (job_id, job_title)
GROUP BY city, country, keyword, place_jobs, all_jobs
QUALIFY num_of_jobs >= 5 AND quotient >= 1.5
