WITH jobs AS (SELECT city_geopy AS job_location FROM stored_jobs)
SELECT * FROM {{parts/largest_city_pairs}}
