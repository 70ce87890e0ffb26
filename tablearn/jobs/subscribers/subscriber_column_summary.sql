-- Count, mean, deviation and extremes of each integer and text column of the observations.
WITH integers AS (
    SELECT user_id, rebill_period_in_months, first_sub, age, all_time_views, last_month_views,
           next_month_views
    FROM chapter_views
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x)::VARCHAR AS min_value, max(x)::VARCHAR AS max_value
FROM integers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT column_name, count(x), NULL, NULL, min(x), max(x)
FROM chapter_views UNPIVOT INCLUDE NULLS (x FOR column_name IN (payment_method_type, country))
GROUP BY column_name
