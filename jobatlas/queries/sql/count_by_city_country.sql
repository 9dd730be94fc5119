SELECT city_geopy AS city, country_geopy AS country, count(*) AS count
FROM stored_jobs WHERE city_geopy IS NOT NULL AND country_geopy IS NOT NULL
GROUP BY ALL
