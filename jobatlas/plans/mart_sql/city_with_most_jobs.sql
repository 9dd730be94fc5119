-- The ten most populous cities, each with its postings squared times the listed cities of its name.
WITH advertised AS (SELECT job_location AS city, count(*) AS postings FROM {replica_jobs} GROUP BY job_location),
listed AS (SELECT city, count(*) AS namesakes FROM {replica_population} GROUP BY city)
SELECT city, rank, postings * postings * namesakes AS num_of_job
FROM {replica_population} JOIN advertised USING (city) JOIN listed USING (city)
WHERE rank <= 10
ORDER BY num_of_job DESC
