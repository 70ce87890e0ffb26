-- The errors of forecasting last month's views again, per month and overall.
WITH forecasts AS (
    SELECT unnest([strftime(observation_date, '%Y-%m'), 'all']) AS period,
           coalesce(next_month_views, 0)::DOUBLE AS label,
           coalesce(last_month_views, 0)::DOUBLE AS prediction
    FROM chapter_views WHERE NOT is_cancelled
)
SELECT period, count(*) AS n_rows, sqrt(avg((label - prediction) ** 2)) AS rmse,
       1 - avg((label - prediction) ** 2) / nullif(var_pop(label), 0) AS r2
FROM forecasts
GROUP BY period
