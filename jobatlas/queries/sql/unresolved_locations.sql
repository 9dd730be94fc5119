WITH wanted AS (SELECT delivery_id, id, fetched_at, lower(location) AS place_text FROM job_feed)
SELECT trim(place_text, {{parts/white_space}}) AS location, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT id) AS postings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{parts/looked_up}} WHERE NOT skipped AND found_city IS NULL
GROUP BY 1
