-- Each listed city's postings by employment type. Cities are matched by name alone.
-- Counting first turns the city with a third of all postings into a few rows before the join.
WITH mix AS (
    SELECT job_location AS city, employment_type, count(*) AS num_of_jobs, count_if(remote = 'true') AS num_remote,
           max(date_posted) AS last_posted
    FROM {replica_jobs}
    GROUP BY job_location, employment_type
)
SELECT rank, city, country, population, employment_type, num_of_jobs, num_remote, last_posted
FROM {replica_population} JOIN mix USING (city)
