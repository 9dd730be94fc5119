WITH responses AS (
    SELECT *, min(page) FILTER (document IS NOT NULL AND (document ->> 'next') IS NULL)
                  OVER (PARTITION BY crawl_id) AS last_page
    FROM {{parts/responses}}
)
SELECT crawl_id, count(*) AS requests, count(*) - count(document) AS failed_requests,
       count(DISTINCT page) FILTER (document IS NOT NULL) AS pages_read, last_page,
       len(range(last_page))
           - count(DISTINCT page) FILTER (document IS NOT NULL AND page BETWEEN 1 AND last_page) AS missing_pages,
       CASE WHEN last_page IS NOT NULL THEN
           count(DISTINCT page) FILTER (document IS NOT NULL AND page > last_page)
       END AS pages_after_end,
       coalesce(missing_pages = 0, false) AS complete
FROM responses GROUP BY crawl_id, last_page
