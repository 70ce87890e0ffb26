-- Count, sum and latest of the ratings of each user and course.
WITH ratings AS (
    SELECT *, 100 * proportion_watched AS rating
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1
)
SELECT user_id, course_id, count(*) AS n_ratings, sum(rating) AS total_rating,
       max(viewed_at) AS last_viewed_at,
       first(rating ORDER BY viewed_at DESC NULLS LAST, rating DESC) AS last_rating
FROM ratings
GROUP BY user_id, course_id
