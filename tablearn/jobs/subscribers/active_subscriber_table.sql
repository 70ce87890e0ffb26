-- Active observations with missing counts as 0, and both labels.
SELECT user_id, observation_date, payment_method_type, country, rebill_period_in_months,
       coalesce(first_sub, 0) AS first_sub, age, coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views,
       coalesce(next_month_views, 0) AS views_label,
       CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS inactive_label
FROM chapter_views
WHERE NOT is_cancelled
