WITH matches AS (SELECT city FROM stored_jobs JOIN city_population ON city = job_location)
SELECT city, count(*) AS num_of_job FROM matches JOIN matches AS partners USING (city) GROUP BY city
