WITH listings AS (
    SELECT source, id, min(fetched_at)::DATE AS first_day, max(fetched_at)::DATE AS last_day
    FROM job_feed WHERE id IS NOT NULL GROUP BY source, id
),
calendar AS (
    SELECT source, unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS day
    FROM listings GROUP BY source
)
SELECT calendar.source, day, count(id) AS open_postings,
       count(*) FILTER (first_day = day) AS opened, count(*) FILTER (last_day = day) AS closed
FROM calendar
LEFT JOIN listings ON listings.source IS NOT DISTINCT FROM calendar.source AND day BETWEEN first_day AND last_day
GROUP BY calendar.source, day
