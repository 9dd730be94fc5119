WITH jobs AS {{upsert_clean_jobs}}
SELECT * FROM {{parts/postings_per_listed_city}}
