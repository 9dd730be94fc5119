-- Postings are counted per place first, so the busiest city enters the join as one row.
WITH counts AS (
    SELECT city, country, count(*) AS num_of_jobs FROM {serving_jobs} GROUP BY city, country
)
SELECT cities.*, counts.num_of_jobs
FROM {serving_population} AS cities
JOIN counts ON counts.city = cities.city AND counts.country = cities.country
WHERE cities.population IS NOT NULL
ORDER BY cities.population, counts.num_of_jobs DESC
