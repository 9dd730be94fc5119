SELECT etl_name, max(run_id) + 1 AS next_run_id FROM run_log GROUP BY etl_name
UNION ALL
SELECT 'new_load', 1 WHERE 'new_load' NOT IN (SELECT etl_name FROM run_log)
