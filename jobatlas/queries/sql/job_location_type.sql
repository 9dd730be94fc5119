WITH jobs AS (FROM stored_jobs)
SELECT * FROM {{parts/work_location_counts}}
