-- Each populated city with each of its stored postings, or once with nulls if it has none.
SELECT cities.*, stored_jobs.*
FROM {{best_row_per_city}} AS cities
LEFT JOIN stored_jobs ON city_geopy = city AND country_geopy = country
WHERE population IS NOT NULL
