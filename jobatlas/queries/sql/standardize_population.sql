WITH wanted AS (SELECT * EXCLUDE (city, country), lower(city) AS place_text FROM city_listing)
SELECT population, pop2024, pop2023, coalesce(found_city, marker) AS city, coalesce(found_country, marker) AS country,
       growthrate, lower(type) AS type, rank
FROM {{parts/looked_up}}
