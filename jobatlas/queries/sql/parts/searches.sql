-- The saved searches as lower-case terms and wanted location.
SELECT search_id, coalesce(lower(location), '') AS wanted,
       regexp_extract_all(coalesce(lower(search_query), ''), '[^\s\pZ\v\x1c-\x1f\x85]+') AS terms
FROM saved_searches
