-- The lines of CSV files that do not fit their file's header, with the first reason that applies.
WITH lines AS (
    SELECT *,
           CASE WHEN raw_line != ''
                     AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN len(regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),'))::INTEGER
           END AS n_fields
    FROM csv_lines WHERE file_name LIKE '%.csv'
), headers AS (
    SELECT DISTINCT ON (folder, file_name) folder, file_name, raw_line AS header, n_fields AS width
    FROM lines WHERE line_no = 1 ORDER BY folder, file_name, line_id
)
SELECT line_id, folder, file_name, line_no,
       CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
            WHEN width IS NULL THEN 'no_header'
            WHEN n_fields IS NULL THEN 'quoting'
            WHEN raw_line = header THEN 'repeated_header'
            WHEN n_fields < width THEN 'too_few_fields'
            WHEN n_fields > width THEN 'too_many_fields' END AS reason,
       n_fields
FROM lines LEFT JOIN headers USING (folder, file_name)
WHERE line_no > 1 AND reason IS NOT NULL
