WITH runs AS (
    SELECT etl_name, run_id, config FROM run_log
    WHERE status = 'start' AND CASE WHEN json_valid(config) THEN
        json_type(config) = 'OBJECT' AND list_has_all(['VARCHAR'], json_type(config, '$.*'))
    END
    QUALIFY row_number() OVER (PARTITION BY etl_name, run_id ORDER BY logged_at) = 1
),
pairs AS (
    SELECT *, lag(run_id) OVER history AS previous_run_id, lag(config) OVER history AS earlier
    FROM runs WINDOW history AS (PARTITION BY etl_name ORDER BY run_id)
    QUALIFY earlier IS NOT NULL
)
SELECT etl_name, run_id, setting, previous_run_id,
       json_extract_string(earlier, '$.*')[-list_position(list_reverse(json_keys(earlier)), setting)] AS old_value,
       json_extract_string(config, '$.*')[-list_position(list_reverse(json_keys(config)), setting)] AS new_value
FROM (SELECT *, unnest(list_distinct(json_keys(config) || json_keys(earlier))) AS setting FROM pairs)
WHERE old_value IS DISTINCT FROM new_value
