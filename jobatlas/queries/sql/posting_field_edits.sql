WITH deliveries AS (
    SELECT DISTINCT id, fetched_at, delivery_id, to_json(struct_pack(
        role, company_name, company_num_employees, employment_type, location, remote,
        logo, url, text, date_posted, keywords, source
    )) AS content
    FROM job_feed WHERE id IS NOT NULL
),
pairs AS (SELECT *, lag(content) OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS earlier FROM deliveries)
SELECT field, count(*) AS edits,
       count(*) FILTER ((content ->> 'date_posted') IS NOT DISTINCT FROM (earlier ->> 'date_posted')) AS silent_edits,
       count(DISTINCT id) AS postings
FROM (SELECT *, unnest(json_keys(earlier)) AS field FROM pairs)
WHERE (content ->> field) IS DISTINCT FROM (earlier ->> field)
GROUP BY field
