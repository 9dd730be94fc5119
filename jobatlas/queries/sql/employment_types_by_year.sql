SELECT *, num_of_jobs / sum(num_of_jobs) OVER (PARTITION BY job_post_year) AS share,
       rank() OVER (PARTITION BY job_post_year ORDER BY num_of_jobs DESC)::INT AS position,
       sum(num_of_jobs) OVER (PARTITION BY employment_type ORDER BY job_post_year)::BIGINT AS cumulative_jobs
FROM (
    SELECT year(date_posted) AS job_post_year, employment_type, count(*) AS num_of_jobs
    FROM stored_jobs WHERE date_posted IS NOT NULL GROUP BY ALL
)
