WITH RECURSIVE needed AS (SELECT greatest(5, (count(*) + 99) // 100) FROM stored_jobs),
common AS (SELECT * FROM {{parts/job_keywords}} QUALIFY count(*) OVER (PARTITION BY keyword) >= (FROM needed)),
bundles AS (
    SELECT job_id, job_title, [keyword] AS bundle FROM common
    UNION ALL
    SELECT job_id, job_title, list_append(bundle, keyword)
    FROM bundles JOIN common USING (job_id, job_title)
    WHERE keyword > bundle[-1] AND len(bundle) < 4
)
SELECT array_to_string(bundle, '|') AS keyword_set, len(bundle)::INT AS set_size, count(*) AS num_of_jobs,
       count(*) / (SELECT count(*) FROM stored_jobs) AS support
FROM bundles WHERE len(bundle) >= 2
GROUP BY bundle HAVING count(*) >= (FROM needed)
