-- The rows of `postings` with `posted_at` in UTC, which is null unless `date_posted` is a real ISO 8601 time.
SELECT *,
       CASE WHEN regexp_full_match(
           date_posted, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
       ) THEN make_timestamp(epoch_us(try_cast(
           date_posted || CASE WHEN regexp_matches(date_posted, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
           AS TIMESTAMPTZ
       ))) END AS posted_at
FROM postings
