-- The remote and office postings among `jobs`.
SELECT CASE remote WHEN 'true' THEN 'remote work' WHEN 'false' THEN 'office work' END AS work_location,
       count(*) AS num_of_job
FROM jobs GROUP BY ALL
