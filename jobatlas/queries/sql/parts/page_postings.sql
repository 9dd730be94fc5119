-- The postings of the pages in which every value has the right kind.
WITH checked AS (
    SELECT *,
           json_type(result) = 'OBJECT'
           AND coalesce(json_type(result, '$.remote'), 'NULL') IN ('NULL', 'BOOLEAN')
           AND coalesce(json_type(result, '$.keywords'), 'NULL') IN ('NULL', 'ARRAY')
           AND list_has_all(['NULL', 'VARCHAR'], json_type(result, '$.keywords[*]'))
           AND NOT list_has_any(['BOOLEAN', 'ARRAY', 'OBJECT'], json_type(result, [
               '$.id', '$.role', '$.company_name', '$.company_num_employees', '$.employment_type', '$.location',
               '$.logo', '$.url', '$.text', '$.date_posted', '$.source'
           ])) AS fits
    FROM {{parts/page_results}}
)
SELECT page_id, position, crawl_id, fetched_at, page, unnest(from_json(result, '{
           "id": "VARCHAR", "role": "VARCHAR", "company_name": "VARCHAR", "company_num_employees": "VARCHAR",
           "employment_type": "VARCHAR", "location": "VARCHAR", "remote": "BOOLEAN", "logo": "VARCHAR",
           "url": "VARCHAR", "text": "VARCHAR", "date_posted": "VARCHAR", "keywords": ["VARCHAR"], "source": "VARCHAR"
       }'))
FROM checked WHERE page_id NOT IN (SELECT page_id FROM checked WHERE fits IS NOT true)
