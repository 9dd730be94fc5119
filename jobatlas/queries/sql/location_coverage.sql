SELECT job_location, city_geopy AS city, country_geopy AS country, rank, population, rank IS NOT NULL AS covered
FROM {{resolve_locations}}
LEFT JOIN {{best_row_per_city}} AS cities
    ON cities.city = city_geopy AND cities.country = country_geopy AND population IS NOT NULL
WHERE city_geopy NOT IN ('nan', 'unknown')
