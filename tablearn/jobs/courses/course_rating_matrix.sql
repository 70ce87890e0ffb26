-- The mean rating of each user and course, both numbered densely in the order of their ids.
WITH ratings AS (
    SELECT *, 100 * proportion_watched AS rating
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1
)
SELECT user_id, course_id, (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_index,
       (dense_rank() OVER (ORDER BY course_id) - 1)::INTEGER AS course_index,
       count(*) AS n_ratings, avg(rating) AS rating
FROM ratings
GROUP BY user_id, course_id
