-- The number of postings of each employment type.
SELECT employment_type, count(*) AS max FROM {replica_jobs} GROUP BY employment_type
