-- Every trial's country group and conversion label.
SELECT trial_id, country, coalesce(country_group, 'OTHER') AS country_group,
       CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
FROM free_trials LEFT JOIN country_groups USING (country)
