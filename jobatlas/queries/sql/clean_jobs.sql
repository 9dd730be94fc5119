WITH postings AS (SELECT DISTINCT * FROM job_feed)
SELECT * EXCLUDE (fetched_at, page) FROM {{parts/clean_postings}}
