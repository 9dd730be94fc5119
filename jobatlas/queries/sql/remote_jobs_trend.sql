SELECT *, num_remote / num_of_jobs AS remote_share, num_remote - lag(num_remote) OVER (ORDER BY month) AS remote_change
FROM (
    SELECT date_trunc('month', date_posted)::DATE AS month, count(*) AS num_of_jobs,
           count(*) FILTER (remote = 'true') AS num_remote
    FROM stored_jobs WHERE date_posted IS NOT NULL GROUP BY ALL
)
