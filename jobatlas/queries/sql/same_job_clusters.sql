WITH RECURSIVE links AS (
    SELECT job_id, min(job_id) OVER (PARTITION BY url) AS other FROM stored_jobs WHERE url NOT IN ('none', '')
    UNION
    SELECT job_id, min(job_id) OVER (PARTITION BY company_name, job_description) FROM stored_jobs
    WHERE company_name NOT IN ('none', '') AND job_description NOT IN ('none', '')
),
both_ways AS (SELECT job_id, other FROM links UNION SELECT other, job_id FROM links),
reached AS (
    SELECT job_id AS origin, job_id FROM stored_jobs WHERE job_id NOT IN (SELECT job_id FROM links WHERE other < job_id)
    UNION
    SELECT origin, other FROM reached JOIN both_ways USING (job_id)
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT job_id, min(origin) AS cluster_id FROM reached GROUP BY job_id)
