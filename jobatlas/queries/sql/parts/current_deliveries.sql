-- The latest delivery of each posting.
SELECT * FROM job_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1
