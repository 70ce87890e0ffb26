-- Category indexes and one-hot slots of active observations, learned from the training users.
WITH active AS (
    SELECT *, ('0x' || md5(user_id::VARCHAR)[1:8])::BIGINT % 10 < 9 AS is_train,
           rebill_period_in_months::VARCHAR AS rebill
    FROM chapter_views WHERE NOT is_cancelled
), counts AS (
    SELECT name, value, count(*) AS n
    FROM active UNPIVOT (value FOR name IN (payment_method_type, country, rebill))
    WHERE is_train GROUP BY ALL
), known AS (
    SELECT name, list(value ORDER BY n DESC, value) AS labels FROM counts GROUP BY name
), with_labels AS (
    SELECT *,
           coalesce((SELECT labels FROM known WHERE name = 'payment_method_type'), []) AS payments,
           coalesce((SELECT labels FROM known WHERE name = 'country'), []) AS countries,
           coalesce((SELECT labels FROM known WHERE name = 'rebill'), []) AS rebills
    FROM active
), found AS (
    SELECT *, list_position(payments, payment_method_type) - 1 AS p,
           list_position(countries, country) - 1 AS c, list_position(rebills, rebill) - 1 AS r
    FROM with_labels
)
SELECT user_id, observation_date, is_train,
       coalesce(p, len(payments))::INTEGER AS payment_index,
       coalesce(c, len(countries))::INTEGER AS country_index,
       coalesce(r, len(rebills))::INTEGER AS rebill_index,
       len(payments || countries || rebills)::INTEGER AS vector_size,
       [slot FOR slot IN [p, len(payments) + c, len(payments || countries) + r]
        IF slot IS NOT NULL]::INTEGER[] AS hot_slots
FROM found
