-- Monthly confusion counts and accuracy of the rule that idle subscribers stay idle.
WITH outcomes AS (
    SELECT date_trunc('month', observation_date)::DATE AS month_start,
           CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS label,
           CASE WHEN last_month_views > 0 THEN 0 ELSE 1 END AS prediction
    FROM chapter_views WHERE NOT is_cancelled
), months AS (
    SELECT month_start, avg((label = prediction)::INTEGER) AS month_accuracy
    FROM outcomes GROUP BY month_start
)
SELECT month_start, label, prediction, count(*) AS n_rows, month_accuracy
FROM outcomes JOIN months USING (month_start)
GROUP BY ALL
