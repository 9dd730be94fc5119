SELECT job_title, count(*) AS num_of_jobs, avg(y) AS remote_share, covar_pop(y, x) / var_pop(x) AS yearly_change,
       avg(y) - yearly_change * avg(x) AS share_at_2024
FROM (
    SELECT job_title, (remote = 'true')::INT AS y, (date_posted::DATE - DATE '2024-01-01') / 365.25 AS x
    FROM stored_jobs
    WHERE date_posted IS NOT NULL AND remote IN ('true', 'false') AND job_title NOT IN ('none', '')
)
GROUP BY job_title HAVING count(*) >= 5 AND count(DISTINCT x) >= 2
