WITH postings AS (
    SELECT date_trunc('month', fetched_at)::DATE AS month, result, count(*) OVER (PARTITION BY month) AS month_postings
    FROM {{parts/page_results}} WHERE json_type(result) = 'OBJECT'
),
fields AS (
    SELECT month, month_postings, field,
           json_type(result, '$.*')[-list_position(list_reverse(json_keys(result)), field)] AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(result))) AS field FROM postings)
)
SELECT month, field, count(*) AS present, month_postings - count(*) AS absent, count(*) FILTER (kind = 'NULL') AS nulls,
       coalesce(array_to_string(list_sort(list_distinct(list(
           CASE WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
                WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind <> 'NULL' THEN 'number' END
       ))), ','), '') AS kinds
FROM fields GROUP BY month, field, month_postings
