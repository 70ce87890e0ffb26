-- Each feed's column names, and the first type that fits all values of each column.
WITH records AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_lines
    WHERE file_name LIKE '%.csv' AND raw_line != ''
      AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
), headers AS (
    SELECT DISTINCT ON (folder) folder, raw_line AS header, fields AS names
    FROM records WHERE line_no = 1 ORDER BY folder, line_id
), positions AS (
    SELECT folder, generate_subscripts(names, 1) AS position, unnest(names) AS name FROM headers
), cells AS (
    SELECT folder, line_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS v
    FROM records JOIN headers USING (folder)
    WHERE line_no > 1 AND len(fields) = len(names) AND raw_line != header
), fits AS (
    SELECT folder, position,
           bool_and(regexp_full_match(v, '-?\d+') AND try_cast(v AS INTEGER) IS NOT NULL) AS is_int,
           bool_and(regexp_full_match(v, '-?\d+')
                    AND try_cast(v AS BIGINT) IS NOT NULL) AS is_bigint,
           bool_and(regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?')) AS is_double,
           bool_and(lower(v) IN ('true', 'false')) AS is_boolean,
           bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d')
                    AND try_cast(v AS DATE) IS NOT NULL) AS is_date,
           bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS is_timestamp
    FROM cells WHERE v IS NOT NULL GROUP BY ALL
)
SELECT folder, position::INTEGER AS position, coalesce(name, '') AS column_name,
       CASE WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double'
            WHEN is_boolean THEN 'boolean' WHEN is_date THEN 'date'
            WHEN is_timestamp THEN 'timestamp' ELSE 'string' END AS inferred_type,
       count(v) AS n_values, count(line_id) - count(v) AS n_empty
FROM positions LEFT JOIN fits USING (folder, position) LEFT JOIN cells USING (folder, position)
GROUP BY ALL
