WITH durations AS (
    SELECT message AS step,
           epoch_ms(lead(entered_at) OVER (PARTITION BY etl_name, run_id, logged_at ORDER BY line_no))
               - epoch_ms(entered_at) AS ms
    FROM {{parts/log_entries}} WHERE status = 'success'
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY step ORDER BY ms) AS at_or_below, count(*) OVER (PARTITION BY step) AS total
    FROM durations WHERE ms IS NOT NULL
)
SELECT step, count(*) AS samples, sum(ms)::BIGINT AS total_ms,
       min(ms) FILTER (100 * at_or_below >= 50 * total) AS median_ms,
       min(ms) FILTER (100 * at_or_below >= 95 * total) AS p95_ms, max(ms) AS max_ms
FROM ranked GROUP BY step
