WITH jobs AS {{replicate_jobs}},
mart_rows AS (
    SELECT 'city_with_most_jobs' AS mart, city AS label, rank, num_of_job AS value FROM {{parts/largest_city_pairs}}
    UNION ALL
    SELECT 'common_employment_type', employment_type, NULL, count(*) FROM jobs GROUP BY employment_type
    UNION ALL
    SELECT 'job_location_type', work_location, NULL, num_of_job FROM {{parts/work_location_counts}}
    UNION ALL
    SELECT 'job_yearly_comparison', job_post_year || '-' || yr, NULL, num_of_yearly_job FROM {{parts/label_year_sizes}}
)
SELECT *, count(*) AS copies FROM mart_rows GROUP BY ALL
