WITH postings AS (FROM job_feed),
seen AS (SELECT job_id, job_title, max(fetched_at) AS last_seen FROM {{parts/clean_postings}} GROUP BY ALL),
feed AS (SELECT max(fetched_at)::DATE AS last_day FROM job_feed)
SELECT job_id, job_title, date_posted, city_geopy, country_geopy, last_seen,
       last_day IS NOT NULL AND (last_seen IS NULL OR last_day - last_seen::DATE >= 14) AS archived
FROM {{upsert_clean_jobs}} AS jobs LEFT JOIN seen USING (job_id, job_title), feed
