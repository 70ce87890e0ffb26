-- Each trial's last good line, grouped and labelled.
WITH records AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_lines
    WHERE folder = 'free_trials' AND file_name LIKE '%.csv' AND line_no > 1
      AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
), trials AS (
    SELECT try_cast(fields[1] AS BIGINT) AS trial_id, line_id, fields[2] AS country,
           [try_cast(f AS INTEGER) FOR f IN fields[3:6]] AS numbers
    FROM records
    WHERE len(fields) = 6 AND trial_id IS NOT NULL AND list_count(numbers) = list_count(fields[3:6])
      AND list_bool_and([regexp_full_match(f, '-?\d+') FOR f IN fields[1:1] || fields[3:6]])
)
SELECT trial_id, line_id, coalesce(country_group, 'OTHER') AS country_group,
       numbers[1] AS rebill_period, numbers[3] AS chapter_access_count,
       numbers[4] AS seconds_watched, CASE WHEN numbers[2] >= 1 THEN 1 ELSE 0 END AS label
FROM trials LEFT JOIN country_groups USING (country)
QUALIFY line_id = max(line_id) OVER (PARTITION BY trial_id)
