SELECT job_id, count(*) AS num_titles, string_agg(job_title, ' | ' ORDER BY job_title) AS titles,
       min(date_posted) AS first_posted, max(date_posted) AS last_posted
FROM stored_jobs GROUP BY job_id HAVING count(*) >= 2
