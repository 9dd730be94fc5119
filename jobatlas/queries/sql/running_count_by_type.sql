SELECT job_id, job_title, employment_type, date_posted,
       row_number() OVER (
           PARTITION BY employment_type ORDER BY date_posted NULLS LAST, job_id, job_title
       ) AS cumulative_of_employment_type
FROM stored_jobs
