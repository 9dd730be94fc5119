WITH wanted AS (SELECT *, lower(job_location) AS place_text FROM stored_jobs)
SELECT job_id, job_title, job_location, city_geopy AS old_city, country_geopy AS old_country,
       found_city AS new_city, found_country AS new_country
FROM {{parts/looked_up}}
WHERE found_city IS NOT NULL
  AND (found_city IS DISTINCT FROM city_geopy OR found_country IS DISTINCT FROM country_geopy)
