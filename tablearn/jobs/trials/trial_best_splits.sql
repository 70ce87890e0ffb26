-- For each feature, the threshold with the greatest fall in Gini impurity.
WITH trials AS (
    SELECT *, CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
    FROM free_trials LEFT JOIN country_groups USING (country)
    WHERE rebill_period IS NOT NULL AND chapter_access_count IS NOT NULL
      AND seconds_watched IS NOT NULL
), features AS (
    SELECT label, rebill_period, chapter_access_count, seconds_watched,
           avg(label) OVER (PARTITION BY coalesce(country_group, 'OTHER')) AS country_group
    FROM trials
), sides AS (
    SELECT DISTINCT feature, threshold, count(*) OVER up_to AS n_left,
           count(*) OVER whole - count(*) OVER up_to AS n_right,
           avg(label) OVER up_to AS rate_left, avg(label) OVER whole AS rate,
           sum(label) OVER whole - sum(label) OVER up_to AS ones_right
    FROM features UNPIVOT (threshold FOR feature IN (COLUMNS(* EXCLUDE (label))))
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY threshold)
), splits AS (
    SELECT *, ones_right / n_right AS rate_right,
           2 * rate * (1 - rate)
               - 2 * (n_left * rate_left * (1 - rate_left)
                      + n_right * rate_right * (1 - rate_right))
                   / (n_left + n_right) AS gain
    FROM sides WHERE n_right > 0
), best AS (
    SELECT * FROM splits QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12
)
SELECT feature, threshold, gain, n_left, n_right, rate_left, rate_right
FROM best QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)
