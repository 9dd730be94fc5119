WITH runs AS (
    SELECT etl_name, run_id, count(*) FILTER (status = 'start') AS starts,
           min(logged_at) FILTER (status = 'start') AS started_at,
           max(logged_at) FILTER (status IN ('success', 'fail')) AS ended_at,
           coalesce(
               first(status ORDER BY logged_at DESC, status) FILTER (status IN ('success', 'fail')), 'unfinished'
           ) AS outcome,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
    FROM run_log GROUP BY etl_name, run_id
),
stretches AS (
    SELECT *, count(*) FILTER (outcome = 'success') OVER (PARTITION BY etl_name ORDER BY run_id) AS successes FROM runs
)
SELECT * EXCLUDE (successes),
       count(*) FILTER (outcome <> 'success') OVER (PARTITION BY etl_name, successes ORDER BY run_id) AS bad_streak
FROM stretches
