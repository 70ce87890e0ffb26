-- Summaries of every numeric house field, and correlations in which a gap counts as 0.
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, COLUMNS(* EXCLUDE (sale_date))::DOUBLE FROM house_sales
), cells AS (
    SELECT row_id, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_id))))
), summaries AS (
    SELECT name, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min, max(x) AS max
    FROM cells GROUP BY name
), candidates AS (
    SELECT row_id, name, coalesce(x, 0) AS x,
           name IN ('price', 'bedrooms', 'bathrooms', 'sqft_living', 'floors', 'sqft_above',
                    'sqft_basement') AS shortlisted
    FROM cells
    WHERE shortlisted OR name IN ('sqft_lot', 'yr_built', 'sqft_living15', 'sqft_lot15')
), pairs AS (
    SELECT a.name, b.name AS other, a.shortlisted AND b.shortlisted AS in_matrix,
           CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS value
    FROM candidates a JOIN candidates b USING (row_id)
    GROUP BY ALL
)
SELECT statistic, name AS column_name, '' AS other_column, value
FROM summaries UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, stddev, min, max))
UNION ALL SELECT 'corr_matrix', name, other, value FROM pairs WHERE in_matrix
UNION ALL SELECT 'corr_price', name, other, value FROM pairs WHERE other = 'price'
