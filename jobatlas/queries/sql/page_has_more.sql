SELECT page_id, crawl_id, page, document IS NOT NULL AS usable,
       CASE WHEN usable THEN (document ->> 'next') IS NOT NULL END AS has_more
FROM {{parts/responses}}
