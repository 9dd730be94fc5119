-- The rows of `wanted`, with whether its lower-case `place_text` is skipped and the pair found for it.
SELECT asked.* EXCLUDE (trimmed), places.city AS found_city, places.country AS found_country,
       CASE WHEN skipped THEN 'nan' ELSE 'unknown' END AS marker
FROM (
    SELECT *, trim(place_text, {{parts/white_space}}) AS trimmed,
           place_text IS NULL OR place_text IN ('na', 'none') OR contains(place_text, 'remote') AS skipped
    FROM wanted
) AS asked
LEFT JOIN {{parts/gazetteer_places}} AS places ON places.query = CASE WHEN NOT skipped THEN trimmed END
