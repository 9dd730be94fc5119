WITH flagged AS (
    SELECT *, coalesce(date_posted > lag(date_posted) OVER vacancy + INTERVAL 720 HOUR, true) AS starts_chain
    FROM stored_jobs WHERE date_posted IS NOT NULL AND company_name <> 'none' AND job_title <> 'none'
    WINDOW vacancy AS (PARTITION BY company_name, job_title, job_location ORDER BY date_posted, job_id)
),
chained AS (
    SELECT *, sum(starts_chain::INT) OVER vacancy AS chain FROM flagged
    WINDOW vacancy AS (PARTITION BY company_name, job_title, job_location ORDER BY date_posted, job_id)
)
SELECT company_name, job_title, job_location, min(date_posted) AS first_posted, max(date_posted) AS last_posted,
       first(job_id ORDER BY date_posted, job_id) AS first_job_id, count(*) AS postings
FROM chained GROUP BY company_name, job_title, job_location, chain HAVING count(*) >= 2
