WITH compared AS (
    SELECT job_id, job_title, origin.date_posted, (SELECT max(date_posted) FROM replica_jobs) AS mark,
           CASE WHEN held.job_id IS NULL THEN 'missing'
                WHEN origin.job_id IS NULL THEN 'orphan'
                ELSE 'stale' END AS state,
           concat_ws(',',
               CASE WHEN origin.company_name IS DISTINCT FROM held.company_name THEN 'company_name' END,
               CASE WHEN origin.date_posted IS DISTINCT FROM held.date_posted THEN 'date_posted' END,
               CASE WHEN origin.employment_type IS DISTINCT FROM held.employment_type THEN 'employment_type' END,
               CASE WHEN origin.job_description IS DISTINCT FROM held.job_description THEN 'job_description' END,
               CASE WHEN origin.city_geopy IS DISTINCT FROM held.job_location THEN 'job_location' END,
               CASE WHEN origin.keywords IS DISTINCT FROM held.keywords THEN 'keywords' END,
               CASE WHEN origin.remote IS DISTINCT FROM held.remote THEN 'remote' END
           ) AS differing
    FROM stored_jobs AS origin FULL JOIN replica_jobs AS held USING (job_id, job_title)
)
SELECT job_id, job_title, state, CASE WHEN state = 'stale' THEN differing END AS changed_columns,
       state <> 'orphan' AND (mark IS NULL OR coalesce(date_posted > mark, false)) AS caught_by_incremental
FROM compared WHERE state <> 'stale' OR differing <> ''
