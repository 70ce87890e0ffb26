-- The house sales, each replaced or added by its last good delivered line.
WITH records AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_lines
    WHERE folder = 'house_sales' AND file_name LIKE '%.csv' AND line_no > 1
      AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
), parsed AS (
    SELECT line_id, try_cast(fields[1] AS BIGINT) AS house_id,
           try_cast(fields[2] AS DATE) AS sale_date,
           [CASE WHEN i IN (3, 5, 8, 18, 19)
                      AND regexp_full_match(fields[i], '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                 THEN coalesce(try_cast(fields[i] AS DOUBLE), 'Infinity')
                 WHEN regexp_full_match(fields[i], '-?\d+') THEN try_cast(fields[i] AS INTEGER)
            END FOR i IN range(3, 22)] AS numbers
    FROM records
    WHERE len(fields) = 21 AND list_count(numbers) = list_count(fields[3:])
      AND regexp_full_match(fields[1], '-?\d+') AND house_id IS NOT NULL
      AND regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND sale_date IS NOT NULL
), delivered AS (
    SELECT house_id, sale_date, arg_max(numbers, line_id) AS numbers FROM parsed GROUP BY ALL
), registered AS (
    SELECT DISTINCT house_id, sale_date,
           list_value(*COLUMNS(* EXCLUDE (house_id, sale_date))) AS numbers
    FROM house_sales
), merged AS (
    SELECT house_id, sale_date,
           [CASE WHEN isfinite(x) THEN x END FOR x IN coalesce(d.numbers, r.numbers)] AS n,
           CASE WHEN d.numbers IS NULL THEN 'kept' WHEN r.numbers IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM registered r FULL JOIN delivered d USING (house_id, sale_date)
)
SELECT house_id, sale_date, n[1] AS price, n[2]::INT AS bedrooms, n[3] AS bathrooms,
       n[4]::INT AS sqft_living, n[5]::INT AS sqft_lot, n[6] AS floors, n[7]::INT AS waterfront,
       n[8]::INT AS view_score, n[9]::INT AS condition_score, n[10]::INT AS grade,
       n[11]::INT AS sqft_above, n[12]::INT AS sqft_basement, n[13]::INT AS yr_built,
       n[14]::INT AS yr_renovated, n[15]::INT AS zipcode, n[16] AS latitude, n[17] AS longitude,
       n[18]::INT AS sqft_living15, n[19]::INT AS sqft_lot15, action
FROM merged
