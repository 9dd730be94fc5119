-- Each keyword of each stored posting once.
SELECT DISTINCT job_id, job_title, date_posted, keyword
FROM (SELECT *, unnest(regexp_extract_all(keywords, '''([^'']*)''', 1)) AS keyword FROM stored_jobs)
WHERE keyword <> ''
