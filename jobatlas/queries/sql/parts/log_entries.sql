-- Each entry in the log text of each ledger row.
SELECT etl_name, run_id, logged_at, status, line_no, try_strptime(parts[1], '%Y-%m-%d %H:%M:%S,%g') AS entered_at,
       parts[3] AS level, array_to_string(parts[4:], ' - ') AS message
FROM (
    SELECT *, string_split(unnest(lines), ' - ') AS parts, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(logs, chr(10)) AS lines FROM run_log)
)
WHERE len(parts) >= 4 AND regexp_full_match(parts[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}') AND entered_at IS NOT NULL
