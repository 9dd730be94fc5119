WITH RECURSIVE places AS (SELECT city, country, count(*) AS num_of_jobs FROM {{parts/placed_jobs}} GROUP BY ALL),
uses AS (SELECT DISTINCT city, country, job_location FROM {{parts/placed_jobs}}),
reached AS (
    SELECT city, country, city AS member FROM places
    UNION
    SELECT reached.city, reached.country, other.city
    FROM reached
    JOIN uses AS own ON own.city = reached.member AND own.country = reached.country
    JOIN uses AS other ON other.job_location = own.job_location AND other.country = own.country
)
SELECT places.*, first(members.city ORDER BY members.num_of_jobs DESC, members.city) AS main_city,
       count(*) AS group_size, sum(members.num_of_jobs)::BIGINT AS group_jobs
FROM places JOIN reached USING (city, country)
JOIN places AS members ON members.city = reached.member AND members.country = places.country
GROUP BY ALL
