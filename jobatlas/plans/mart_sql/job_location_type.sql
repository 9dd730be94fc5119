-- The number of remote, office and unflagged postings.
SELECT CASE remote WHEN 'true' THEN 'remote work' WHEN 'false' THEN 'office work' END AS work_location,
       count(*) AS num_of_job
FROM {replica_jobs}
GROUP BY work_location
