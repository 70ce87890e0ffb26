-- Ratings, distinct viewers and mean rating of each course in each week.
WITH ratings AS (
    SELECT *, 100 * proportion_watched AS rating
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1
)
SELECT date_trunc('week', viewed_at)::DATE AS week_start, course_id, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_viewers, avg(rating) AS mean_rating
FROM ratings
WHERE viewed_at IS NOT NULL
GROUP BY ALL
