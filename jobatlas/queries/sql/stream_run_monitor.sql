SELECT starts.etl_name, starts.run_id, starts.logged_at AS started_at,
       CASE WHEN ends.status IS NULL THEN 'overdue' ELSE 'failed' END AS alert, ends.logged_at AS ended_at
FROM run_log AS starts
LEFT JOIN run_log AS ends ON ends.etl_name = starts.etl_name AND ends.run_id = starts.run_id
    AND ends.status IN ('success', 'fail')
    AND ends.logged_at BETWEEN starts.logged_at AND starts.logged_at + INTERVAL 30 MINUTE
WHERE starts.status = 'start'
QUALIFY ends.status IS DISTINCT FROM 'success' AND row_number() OVER (
    PARTITION BY starts.etl_name, starts.run_id, starts.logged_at ORDER BY ends.logged_at, ends.status
) = 1
