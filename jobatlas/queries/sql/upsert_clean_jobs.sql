WITH postings AS (FROM job_feed), batch AS {{parts/latest_clean_deliveries}}
SELECT *, 'kept' AS action FROM stored_jobs ANTI JOIN batch USING (job_id, job_title)
UNION ALL
SELECT *, 'updated' FROM batch SEMI JOIN stored_jobs USING (job_id, job_title)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN stored_jobs USING (job_id, job_title)
