SELECT city, country,
       count(*) FILTER (year(date_posted) = 2023) AS jobs_2023,
       count(*) FILTER (year(date_posted) = 2024) AS jobs_2024,
       (jobs_2024 - jobs_2023) / nullif(jobs_2023, 0) AS job_growth,
       (pop2024::BIGINT - pop2023) / nullif(pop2023, 0) AS population_growth
FROM {{parts/city_postings}}
GROUP BY city, country, pop2024, pop2023
