SELECT job_title, count(*) AS num_of_jobs, row_number() OVER (ORDER BY count(*) DESC, job_title)::INT AS position
FROM stored_jobs WHERE job_title NOT IN ('none', '')
GROUP BY job_title
QUALIFY position <= 10
