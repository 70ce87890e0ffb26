-- The good lines of the part-r-*.csv subscriber exports, typed.
WITH records AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_lines
    WHERE folder = 'chapter_views' AND file_name GLOB 'part-r-*.csv' AND line_no > 1
      AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
), typed AS (
    SELECT fields, line_id,
           try_cast(fields[1] AS BIGINT) AS user_id,
           try_cast(fields[2] AS DATE) AS observation_date,
           CASE lower(fields[3]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_cancelled,
           fields[4] AS payment_method_type,
           fields[5] AS country,
           try_cast(fields[6] AS INTEGER) AS rebill_period_in_months,
           try_cast(fields[7] AS INTEGER) AS first_sub,
           try_cast(fields[8] AS INTEGER) AS age,
           try_cast(fields[9] AS INTEGER) AS all_time_views,
           try_cast(fields[10] AS INTEGER) AS last_month_views,
           try_cast(fields[11] AS INTEGER) AS next_month_views
    FROM records WHERE len(fields) = 11
)
SELECT * EXCLUDE (fields)
FROM typed
WHERE (fields[1] IS NULL OR regexp_full_match(fields[1], '-?\d+') AND user_id IS NOT NULL)
  AND (fields[2] IS NULL
       OR regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND observation_date IS NOT NULL)
  AND (fields[3] IS NULL OR is_cancelled IS NOT NULL)
  AND list_bool_and([f IS NULL OR regexp_full_match(f, '-?\d+') AND try_cast(f AS INT) IS NOT NULL
                     FOR f IN fields[6:11]])
