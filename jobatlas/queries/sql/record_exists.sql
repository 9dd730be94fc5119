SELECT *,
       EXISTS (FROM stored_jobs WHERE job_id = delivered.job_id) AS id_exists,
       EXISTS (FROM stored_jobs WHERE job_id = delivered.job_id AND job_title = delivered.job_title) AS key_exists
FROM (
    SELECT DISTINCT lower(id) AS job_id, coalesce(lower(role), 'none') AS job_title FROM job_feed WHERE id IS NOT NULL
) AS delivered
