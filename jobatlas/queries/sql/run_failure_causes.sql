WITH failures AS (
    SELECT etl_name, logged_at,
           regexp_replace(last(message ORDER BY line_no) FILTER (level = 'ERROR'), '[0-9]+', '#', 'g') AS error,
           last(message ORDER BY line_no) FILTER (level = 'INFO') AS step
    FROM run_log LEFT JOIN {{parts/log_entries}} USING (etl_name, run_id, logged_at, status)
    WHERE status = 'fail' GROUP BY etl_name, run_id, logged_at
)
SELECT coalesce(error, 'unknown') AS cause, coalesce(step, 'unknown') AS last_step, count(*) AS failures,
       count(DISTINCT etl_name) AS loads, max(logged_at) AS last_seen
FROM failures GROUP BY ALL
