-- Each response once, with its body as `document` if it is a usable page.
SELECT DISTINCT *,
       CASE WHEN status_code = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN body END
       END AS document
FROM feed_pages
