-- The values of each categorical model input, indexed by falling frequency.
WITH houses AS (
    SELECT COLUMNS(['condition_score', 'grade', 'zipcode'])::VARCHAR FROM house_sales
), subscribers AS (
    SELECT COLUMNS(['payment_method_type', 'country', 'rebill_period_in_months'])::VARCHAR
    FROM chapter_views WHERE NOT is_cancelled
), cells AS (
    SELECT 'house_sales' AS table_name, column_name, value
    FROM houses UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'chapter_views', column_name, value
    FROM subscribers UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gym_results', 'gender', gender FROM gym_results WHERE gender IS NOT NULL
)
SELECT table_name, column_name, value,
       (row_number() OVER (PARTITION BY table_name, column_name
                           ORDER BY count(*) DESC, value) - 1)::INTEGER AS category_index,
       count(*) AS n_rows
FROM cells
GROUP BY table_name, column_name, value
