WITH listed AS (
    SELECT *, count(DISTINCT source) OVER vacancy AS boards, min(date_posted) OVER vacancy AS first_posted
    FROM stored_jobs JOIN {{same_job_clusters}} USING (job_id)
    WINDOW vacancy AS (PARTITION BY cluster_id)
)
SELECT source, count(DISTINCT cluster_id) AS vacancies, count(DISTINCT cluster_id) FILTER (boards = 1) AS exclusive,
       count(DISTINCT cluster_id) FILTER (boards > 1 AND date_posted = first_posted) AS shared_but_first
FROM listed GROUP BY source
