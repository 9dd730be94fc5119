SELECT row_number() OVER (ORDER BY date_posted NULLS LAST, job_id, job_title) AS position,
       year(date_posted) AS job_post_year, month(date_posted) AS job_post_month, employment_type, job_id, job_title
FROM stored_jobs
