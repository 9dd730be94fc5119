WITH counts AS (
    SELECT date_trunc('month', date_posted)::DATE AS month, keyword, count(*) AS num_of_jobs
    FROM {{parts/job_keywords}} GROUP BY ALL
),
totals AS (SELECT date_trunc('month', date_posted)::DATE AS month, count(*) AS jobs FROM stored_jobs GROUP BY ALL)
SELECT counts.*, counts.num_of_jobs / jobs AS share, counts.num_of_jobs - coalesce(earlier.num_of_jobs, 0) AS change
FROM counts JOIN totals USING (month)
LEFT JOIN counts AS earlier ON earlier.keyword = counts.keyword AND earlier.month = counts.month - INTERVAL 1 MONTH
