-- The correlation of each two numbers or category indicators, from exact integer sums.
WITH used AS (
    SELECT row_number() OVER () AS row_id, *
    FROM chapter_views
    WHERE NOT is_cancelled AND age IS NOT NULL AND payment_method_type IS NOT NULL
      AND country IS NOT NULL AND rebill_period_in_months IS NOT NULL
), entries AS (
    SELECT row_id,
           unnest(['age', 'first_sub', 'all_time_views', 'last_month_views', 'next_month_views',
                   'payment_method_type=' || payment_method_type, 'country=' || country,
                   'rebill_period_in_months=' || rebill_period_in_months]) AS name,
           unnest([age, coalesce(first_sub, 0), coalesce(all_time_views, 0),
                   coalesce(last_month_views, 0), coalesce(next_month_views, 0),
                   1, 1, 1])::HUGEINT AS x
    FROM used
), variables AS (
    SELECT name, (SELECT count(*) FROM used) AS n, sum(x) AS total, sum(x * x) AS squares
    FROM (FROM entries UNION ALL BY NAME
          SELECT unnest(['age', 'first_sub', 'all_time_views', 'last_month_views',
                         'next_month_views']) AS name)
    GROUP BY name
), products AS (
    SELECT a.name AS variable_a, b.name AS variable_b, sum(a.x * b.x) AS product
    FROM entries a JOIN entries b USING (row_id) GROUP BY ALL
)
SELECT a.name AS variable_a, b.name AS variable_b,
       (a.n * coalesce(product, 0) - a.total * b.total)
           / nullif(sqrt(a.n * a.squares - a.total * a.total)
                    * sqrt(b.n * b.squares - b.total * b.total), 0) AS correlation
FROM variables a JOIN variables b ON a.name < b.name
LEFT JOIN products p ON p.variable_a = a.name AND p.variable_b = b.name
