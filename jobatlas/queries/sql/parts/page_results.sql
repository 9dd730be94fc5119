-- Each entry in the results of a usable page.
SELECT page_id, crawl_id, fetched_at, page, unnest(results) AS result, generate_subscripts(results, 1)::INT AS position
FROM (SELECT *, json_extract(document, '$.results[*]') AS results FROM {{parts/responses}})
