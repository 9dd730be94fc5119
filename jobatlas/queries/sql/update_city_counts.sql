WITH postings AS (FROM job_feed), batch AS {{parts/latest_clean_deliveries}},
moves AS (
    SELECT batch.city_geopy AS new_city, batch.country_geopy AS new_country,
           stored_jobs.city_geopy AS old_city, stored_jobs.country_geopy AS old_country
    FROM batch JOIN stored_jobs USING (job_id, job_title)
    WHERE new_city IS DISTINCT FROM old_city OR new_country IS DISTINCT FROM old_country
),
entries AS (
    SELECT city_geopy AS city, country_geopy AS country, 'before' AS kind FROM stored_jobs
    UNION ALL SELECT city_geopy, country_geopy, 'added' FROM batch ANTI JOIN stored_jobs USING (job_id, job_title)
    UNION ALL SELECT new_city, new_country, 'in' FROM moves
    UNION ALL SELECT old_city, old_country, 'out' FROM moves
)
SELECT city, country, count(*) FILTER (kind = 'before') AS jobs_before, count(*) FILTER (kind = 'added') AS added,
       count(*) FILTER (kind = 'in') AS moved_in, count(*) FILTER (kind = 'out') AS moved_out,
       jobs_before + added + moved_in - moved_out AS jobs_after
FROM entries WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY city, country
