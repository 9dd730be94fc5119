WITH best AS (SELECT min(page) AS pages FROM job_feed WHERE id IS NOT NULL GROUP BY id)
SELECT *, covered / (SELECT count(*) FROM best) AS coverage
FROM (
    SELECT pages, count(*) AS postings, (SELECT count(DISTINCT id) FROM job_feed WHERE page <= pages) AS covered
    FROM best GROUP BY pages
)
