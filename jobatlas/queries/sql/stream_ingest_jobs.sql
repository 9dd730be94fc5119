WITH postings AS {{parts/page_postings}}
SELECT * EXCLUDE (page_id, position, fetched_at, page) FROM {{parts/clean_postings}}
QUALIFY row_number() OVER (PARTITION BY job_id, job_title ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
