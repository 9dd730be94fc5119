-- The stored postings whose pair is a real place.
SELECT *, city_geopy AS city, country_geopy AS country FROM stored_jobs
WHERE city_geopy NOT IN ('nan', 'unknown') AND country_geopy NOT IN ('nan', 'unknown')
