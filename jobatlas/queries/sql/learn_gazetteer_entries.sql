WITH wanted AS (SELECT city, country, lower(job_location) AS place_text FROM {{parts/placed_jobs}}),
answers AS (
    SELECT trim(place_text, {{parts/white_space}}) AS query, concat_ws(', ', nullif(city, country), country) AS address
    FROM {{parts/looked_up}} WHERE NOT skipped AND found_city IS NULL
)
SELECT query, address, sum(count(*)) OVER (PARTITION BY query)::BIGINT AS postings, count(*) / postings AS agreement
FROM answers GROUP BY query, address
QUALIFY row_number() OVER (PARTITION BY query ORDER BY count(*) DESC, address) = 1
