-- For each column of the five model inputs, counts of the values that would disturb a fit.
WITH houses AS (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM house_sales),
subscribers AS (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM chapter_views),
trials AS (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM free_trials),
gym AS (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM gym_results),
passes AS (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM course_views),
stacked AS (
    SELECT 'house_sales' AS table_name, *
    FROM houses UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'chapter_views', * FROM subscribers UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'free_trials', * FROM trials UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gym_results', * FROM gym UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'course_views', * FROM passes UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), cells AS (
    SELECT table_name, column_name, cell[1] AS kind, cell[2] AS text,
           CASE WHEN kind IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN text::DOUBLE END AS number
    FROM stacked
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(number)) AS n_not_finite,
       count(*) FILTER (isfinite(number) AND number < 0) AS n_negative,
       count(*) FILTER (number = 0) AS n_zero,
       count(*) FILTER (kind = 'VARCHAR' AND replace(text, ' ', '') = '') AS n_blank,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE text END)
           FILTER (isfinite(number) IS NOT false) < 2 AS is_constant
FROM cells
GROUP BY table_name, column_name
