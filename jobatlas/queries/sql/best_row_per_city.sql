SELECT population, pop2024, pop2023, city_geopy AS city, country_geopy AS country, growthrate, type, rank,
       count(*) OVER (PARTITION BY city_geopy, country_geopy) AS listed_rows
FROM city_population
WHERE city_geopy IS NOT NULL AND country_geopy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_geopy, country_geopy ORDER BY population DESC NULLS LAST, rank) = 1
