-- The correlation of each two numeric house fields, over the rows in which both are known.
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, COLUMNS(* EXCLUDE (house_id, sale_date))::DOUBLE
    FROM house_sales
), cells AS (
    SELECT row_id, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (row_id)
GROUP BY ALL
