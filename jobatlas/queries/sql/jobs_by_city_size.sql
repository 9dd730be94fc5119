WITH cities AS (
    SELECT population, count(job_id) AS jobs, count(*) FILTER (remote = 'true') AS remote_jobs
    FROM {{parts/city_postings}} WHERE population >= 1
    GROUP BY city, country, population
)
SELECT pow(10, floor(log10(population)))::BIGINT AS size_floor, count(*) AS cities,
       sum(population)::BIGINT AS residents, sum(jobs)::BIGINT AS num_of_jobs,
       100000 * num_of_jobs / residents AS jobs_per_100k, sum(remote_jobs) / nullif(num_of_jobs, 0) AS remote_share
FROM cities GROUP BY size_floor
