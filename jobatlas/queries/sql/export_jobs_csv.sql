SELECT * FROM stored_jobs
