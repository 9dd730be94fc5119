WITH listings AS (
    SELECT source, (max(fetched_at)::DATE - min(fetched_at)::DATE)::INT AS days,
           (SELECT max(fetched_at)::DATE FROM job_feed) - max(fetched_at)::DATE >= 14 AS has_closed
    FROM job_feed WHERE id IS NOT NULL GROUP BY source, id
),
ages AS (
    SELECT source, days,
           (SELECT count(*) FROM listings WHERE source IS NOT DISTINCT FROM own.source AND days >= own.days) AS at_risk,
           count(*) FILTER (has_closed) AS closed
    FROM listings AS own GROUP BY source, days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY source ORDER BY days) AS still_open FROM ages
