WITH deliveries AS (
    SELECT DISTINCT delivery_id, id, lower(location) AS location,
           coalesce(NOT remote AND NOT contains(lower(location), 'remote'), false) AS onsite
    FROM job_feed
),
wanted AS (SELECT DISTINCT location AS place_text FROM deliveries WHERE onsite),
location_map AS (
    SELECT place_text, coalesce(found_city, 'unknown') AS city_geopy,
           coalesce(found_country, 'unknown') AS country_geopy
    FROM {{parts/looked_up}}
)
SELECT deliveries.*, city_geopy, country_geopy FROM deliveries LEFT JOIN location_map ON place_text = location
