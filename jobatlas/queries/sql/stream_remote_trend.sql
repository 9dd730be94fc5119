SELECT fetched_at::DATE - earlier::INT AS period_start, source, count(*) AS deliveries,
       count(*) FILTER (remote) AS num_remote, num_remote / nullif(count(remote), 0) AS remote_share
FROM (SELECT DISTINCT delivery_id, fetched_at, source, remote, unnest(range(7)) AS earlier FROM job_feed)
GROUP BY period_start, source
