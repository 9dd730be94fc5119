WITH records AS (
    SELECT line_id, file_name, line_no, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM city_csv_lines WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){8}')
)
SELECT file_name, line_no, try_cast(fields[1] AS INT) AS population, try_cast(fields[2] AS INT) AS pop2024,
       try_cast(fields[3] AS INT) AS pop2023, fields[4] AS city, fields[5] AS country,
       try_cast(fields[6] AS DOUBLE) AS growthrate, fields[7] AS type, try_cast(fields[8] AS BIGINT) AS rank
FROM records
WHERE regexp_full_match(fields[8], '[+-]?\d+') AND rank IS NOT NULL
  AND regexp_full_match(coalesce(fields[6], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND len([
      field FOR field IN fields[1:3]
      IF field IS NOT NULL AND (NOT regexp_full_match(field, '[+-]?\d+') OR try_cast(field AS INT) IS NULL)
  ]) = 0
QUALIFY row_number() OVER (PARTITION BY file_name, rank ORDER BY line_no, line_id) = 1
