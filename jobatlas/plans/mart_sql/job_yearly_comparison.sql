-- Every posting with the size of its reporting year. Months are compared as text, as the dashboards expect.
WITH dated AS (
    SELECT bigint(year(date_posted)) AS job_post_year, bigint(month(date_posted)) AS yr,
           CASE WHEN job_post_year || '-' || yr BETWEEN '2023-6' AND '2024-6' THEN 'current_year'
                WHEN job_post_year || '-' || yr BETWEEN '2022-6' AND '2023-6' THEN 'last_year'
                ELSE 'null' END AS period
    FROM {replica_jobs}
),
-- Three rows at most. A window over the periods would push the whole table through three tasks.
sizes AS (SELECT period, count(*) AS num_of_yearly_job FROM dated GROUP BY period)
SELECT /*+ BROADCAST(sizes) */ job_post_year, yr, num_of_yearly_job FROM dated JOIN sizes USING (period)
