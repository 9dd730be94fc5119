SELECT country_geopy AS country, source, count(*) AS num_of_jobs, count(*) FILTER (remote = 'true') AS num_remote,
       max(date_posted) AS newest_posted
FROM stored_jobs SEMI JOIN city_population USING (city_geopy, country_geopy)
GROUP BY ALL
