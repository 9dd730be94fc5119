-- What analysts see of a listed city.
SELECT population, pop2024, pop2023, city_geopy AS city, country_geopy AS country, growthrate, type, rank
FROM {population}
