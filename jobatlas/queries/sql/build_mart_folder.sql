SELECT rank, listed.city_geopy AS city, country, population, employment_type, count(*) AS num_of_jobs,
       count(*) FILTER (remote = 'true') AS num_remote, max(date_posted) AS last_posted
FROM city_population AS listed JOIN {{replicate_jobs}} AS jobs ON jobs.job_location = listed.city_geopy
GROUP BY ALL
