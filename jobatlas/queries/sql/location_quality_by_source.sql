WITH wanted AS (SELECT source, remote, lower(location) AS place_text FROM {{parts/current_deliveries}}),
classified AS (
    SELECT source, NOT remote AND contains(place_text, 'remote') AS conflicts,
           CASE WHEN place_text IS NULL OR place_text = 'none' THEN 'missing'
                WHEN skipped THEN 'skipped'
                WHEN found_city IS NOT NULL THEN 'resolved'
                ELSE 'unresolved' END AS class
    FROM {{parts/looked_up}}
)
SELECT source, count(*) AS postings, count(*) FILTER (class = 'missing') AS missing,
       count(*) FILTER (class = 'skipped') AS skipped, count(*) FILTER (class = 'resolved') AS resolved,
       count(*) FILTER (class = 'unresolved') AS unresolved, resolved / postings AS resolved_share,
       count(*) FILTER (conflicts) AS flag_conflicts
FROM classified GROUP BY source
