-- The rows of `jobs` in each listed city.
SELECT population, pop2024, pop2023, city_geopy AS city, country_geopy AS country, growthrate, type, rank,
       count(*) AS num_of_jobs
FROM city_population JOIN jobs USING (city_geopy, country_geopy)
WHERE population IS NOT NULL
GROUP BY population, pop2024, pop2023, city_geopy, country_geopy, growthrate, type, rank
