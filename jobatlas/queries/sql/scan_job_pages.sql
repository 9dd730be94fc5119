SELECT * REPLACE (
    CASE WHEN keywords IS NOT NULL THEN coalesce(array_to_string(keywords, '|'), '') END AS keywords
)
FROM {{parts/page_postings}}
