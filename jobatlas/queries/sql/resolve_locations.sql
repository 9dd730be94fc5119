WITH wanted AS (SELECT DISTINCT lower(location) AS place_text FROM job_feed WHERE lower(location) <> 'none')
SELECT place_text AS job_location, coalesce(found_city, marker) AS city_geopy,
       coalesce(found_country, marker) AS country_geopy
FROM {{parts/looked_up}}
