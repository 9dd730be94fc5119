-- The latest clean delivery of each job and title among `postings`.
SELECT * EXCLUDE (delivery_id, fetched_at, page) FROM {{parts/clean_postings}}
QUALIFY row_number() OVER (PARTITION BY job_id, job_title ORDER BY fetched_at DESC, delivery_id DESC) = 1
