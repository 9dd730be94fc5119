SELECT DISTINCT lower(location) AS job_location FROM job_feed WHERE lower(location) <> 'none'
