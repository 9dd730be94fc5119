-- The ten most populous cities with their squared counts, for `jobs` whose `job_location` is the standard city.
SELECT city, rank, postings * postings * namesakes AS num_of_job
FROM (
    SELECT city_geopy AS city, rank,
           (SELECT count(*) FROM jobs WHERE job_location = largest.city_geopy) AS postings,
           (SELECT count(*) FROM city_population WHERE city_geopy = largest.city_geopy) AS namesakes
    FROM city_population AS largest WHERE rank <= 10
)
WHERE postings > 0
