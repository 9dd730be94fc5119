SELECT DISTINCT search_id, id
FROM {{parts/searches}}
JOIN (
    SELECT id, coalesce(lower(role), '') AS role, coalesce(lower(text), '') AS text,
           coalesce(lower(location), '') AS place
    FROM job_feed WHERE id IS NOT NULL
) ON contains(place, wanted)
WHERE len([term FOR term IN terms IF NOT contains(role, term) AND NOT contains(text, term)]) = 0
