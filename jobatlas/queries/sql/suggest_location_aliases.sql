-- DuckDB's levenshtein counts bytes. Each pair is therefore respelt with one byte per character:
-- its place among the location's characters, or 0 for a character that the location lacks.
WITH texts AS (
    SELECT location, string_split(location, '') AS letters, list_distinct(letters) AS alphabet
    FROM {{unresolved_locations}} WHERE length(location) >= 5
),
pairs AS (
    SELECT * FROM texts JOIN gazetteer ON length(query) BETWEEN length(location) - 2 AND length(location) + 2
    WHERE address IS NOT NULL AND length(translate(query, location, '')) <= 2
)
SELECT location, query AS suggested_query,
       levenshtein(
           array_to_string([chr(1 + list_position(alphabet, letter)) FOR letter IN letters], ''),
           array_to_string([
               chr(1 + coalesce(list_position(alphabet, letter), 0)) FOR letter IN string_split(query, '')
           ], '')
       )::INT AS distance,
       address
FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY location ORDER BY distance, query) = 1
