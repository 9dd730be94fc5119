WITH deliveries AS (
    SELECT DISTINCT *, row(
        role, company_name, company_num_employees, employment_type, location, remote,
        logo, url, text, date_posted, keywords, source
    ) AS content
    FROM job_feed WHERE id IS NOT NULL
),
flagged AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS changed
    FROM deliveries
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY fetched_at, delivery_id)::INT AS version FROM flagged
)
SELECT id, version, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS deliveries, role, location, employment_type, remote
FROM numbered GROUP BY id, version, role, location, employment_type, remote
