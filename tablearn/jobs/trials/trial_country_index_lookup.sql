-- The country groups by falling number of trials, with their conversion rates.
WITH counts AS (
    SELECT coalesce(country_group, 'OTHER') AS country_group, count(*) AS n_trials,
           count(*) FILTER (payments_made >= 1) AS n_converted
    FROM free_trials LEFT JOIN country_groups USING (country)
    GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY n_trials DESC, country_group) - 1)::INTEGER AS country_index,
       *, n_converted / n_trials AS conversion_rate
FROM counts
