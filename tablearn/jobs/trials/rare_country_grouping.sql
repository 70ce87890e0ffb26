-- Each trial's country if it is among the 31 most frequent, else OTHER, and that group's index.
WITH kept AS (
    SELECT country FROM free_trials WHERE country != 'OTHER'
    GROUP BY country ORDER BY count(*) DESC, country LIMIT 31
), grouped AS (
    SELECT trial_id, coalesce(kept.country, 'OTHER') AS country_group
    FROM free_trials LEFT JOIN kept ON kept.country = free_trials.country
), indexes AS (
    SELECT country_group,
           (row_number() OVER (ORDER BY count(*) DESC, country_group) - 1)::INTEGER AS group_index
    FROM grouped GROUP BY country_group
)
SELECT trial_id, country_group, group_index FROM grouped JOIN indexes USING (country_group)
