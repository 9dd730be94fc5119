-- Which job boards to read in each country, by their postings in its listed cities.
SELECT country_geopy AS country, source, count(*) AS num_of_jobs, count_if(remote = 'true') AS num_remote,
       max(date_posted) AS newest_posted
FROM {board_postings} AS postings
SEMI JOIN {listed_places} AS places ON postings.job_location = places.city AND postings.country_geopy = places.country
GROUP BY country_geopy, source
