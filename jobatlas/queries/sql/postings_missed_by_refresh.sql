WITH deliveries AS (
    SELECT *, page = 1 OR fetch_id = (SELECT first(fetch_id ORDER BY fetched_at, fetch_id) FROM job_feed) AS loaded
    FROM job_feed WHERE id IS NOT NULL
)
SELECT id, CASE WHEN bool_or(loaded) THEN 'behind' ELSE 'never_loaded' END AS state,
       last(delivery_id ORDER BY fetched_at, delivery_id) AS latest_delivery_id,
       last(delivery_id ORDER BY fetched_at, delivery_id) FILTER (loaded) AS loaded_delivery_id,
       min(page) AS best_page
FROM deliveries GROUP BY id HAVING latest_delivery_id IS DISTINCT FROM loaded_delivery_id
