SELECT CASE WHEN date_posted >= '2023-06-01' AND date_posted < '2024-07-01' THEN 'current_year'
            WHEN date_posted >= '2022-06-01' AND date_posted < '2023-06-01' THEN 'last_year'
            ELSE 'null' END AS yr,
       count(*) AS num_of_yearly_job
FROM stored_jobs GROUP BY ALL
