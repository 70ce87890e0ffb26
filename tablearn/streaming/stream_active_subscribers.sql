-- The latest observation of each user, if it is an active one.
WITH latest AS (
    SELECT DISTINCT ON (user_id) * FROM chapter_views ORDER BY user_id, observation_date DESC
)
SELECT user_id, observation_date, payment_method_type, country, rebill_period_in_months,
       coalesce(first_sub, 0) AS first_sub, age, coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views
FROM latest
WHERE NOT is_cancelled
