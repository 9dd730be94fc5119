-- The rows of `postings` that can be loaded, in clean form. Columns that describe the arrival stay.
WITH wanted AS (
    SELECT *, lower(location) AS place_text FROM {{parts/dated_postings}}
    WHERE id IS NOT NULL AND (date_posted IS NULL OR posted_at IS NOT NULL)
)
SELECT COLUMNS('^(delivery_id|fetched_at|page|page_id|position)$'),
       lower(id) AS job_id,
       coalesce(lower(role), 'none') AS job_title,
       coalesce(lower(company_name), 'none') AS company_name,
       coalesce(lower(company_num_employees), 'none') AS company_num_employees,
       coalesce(lower(employment_type), 'none') AS employment_type,
       coalesce(place_text, 'none') AS job_location,
       coalesce(remote::VARCHAR, 'none') AS remote,
       coalesce(lower(logo), 'none') AS logo,
       coalesce(lower(url), 'none') AS url,
       coalesce(lower(text), 'none') AS job_description,
       posted_at AS date_posted,
       CASE WHEN keywords IS NULL THEN 'none' ELSE concat(
           '[', array_to_string([coalesce('''' || lower(word) || '''', 'none') FOR word IN keywords], ', '), ']'
       ) END AS keywords,
       coalesce(lower(source), 'none') AS source,
       CASE WHEN place_text <> 'none' THEN coalesce(found_city, marker) END AS city_geopy,
       CASE WHEN place_text <> 'none' THEN coalesce(found_country, marker) END AS country_geopy
FROM {{parts/looked_up}}
