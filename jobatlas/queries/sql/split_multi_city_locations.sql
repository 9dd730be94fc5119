WITH pieces AS (
    SELECT job_id, job_title, unnest(string_split_regex(lower(job_location), '[,;/|()]| or | and ')) AS piece
    FROM stored_jobs
),
wanted AS (SELECT job_id, job_title, nullif(trim(piece, {{parts/white_space}}), '') AS place_text FROM pieces),
pairs AS (
    SELECT DISTINCT job_id, job_title, found_city AS city, found_country AS country
    FROM {{parts/looked_up}} WHERE found_city <> found_country
)
SELECT *, 1 / count(*) OVER (PARTITION BY job_id, job_title) AS weight FROM pairs QUALIFY weight < 1
