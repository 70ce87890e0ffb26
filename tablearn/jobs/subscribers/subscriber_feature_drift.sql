-- For each month from 2024 on and each feature, how its values differ from those before 2024.
WITH numbers AS (
    SELECT CASE WHEN observation_date >= DATE '2024-01-01'
                THEN date_trunc('month', observation_date)::DATE END AS month_start,
           COLUMNS(['payment_method_type', 'country', 'rebill_period_in_months'])::VARCHAR,
           coalesce(COLUMNS('^(age|first_sub|all_time_views|last_month_views)$'), 0)::BIGINT
    FROM chapter_views
    WHERE NOT is_cancelled
      AND COLUMNS(['age', 'payment_method_type', 'country', 'rebill_period_in_months']) IS NOT NULL
), cells AS (
    SELECT month_start, feature, value
    FROM numbers
    UNPIVOT (value FOR feature IN (payment_method_type, country, rebill_period_in_months))
    UNION ALL
    SELECT month_start, feature, (sign(x) * ceil(log2(abs(x) + 1)))::INTEGER::VARCHAR
    FROM numbers UNPIVOT (x FOR feature IN (age, first_sub, all_time_views, last_month_views))
), shares AS (
    SELECT month_start, feature, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
    FROM cells GROUP BY month_start, feature, value
)
SELECT now.month_start, feature, sum(now.n)::BIGINT AS n_rows,
       1 - sum(least(now.share, coalesce(usual.share, 0))) AS shift,
       sum(CASE WHEN usual.share IS NULL THEN now.share ELSE 0 END) AS unseen_share
FROM shares now LEFT JOIN (FROM shares WHERE month_start IS NULL) usual USING (feature, value)
WHERE now.month_start IS NOT NULL AND EXISTS (FROM shares WHERE month_start IS NULL)
GROUP BY ALL
