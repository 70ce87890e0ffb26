-- The five most widely watched courses, for each requested user without a rating.
WITH ratings AS (
    SELECT *, 100 * proportion_watched AS rating
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1
), popular AS (
    SELECT course_id, count(DISTINCT user_id) AS n_viewers, avg(rating) AS mean_rating,
           row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, course_id)::INTEGER AS rank
    FROM ratings GROUP BY course_id
), strangers AS (
    SELECT user_id FROM course_requests WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM ratings
)
SELECT user_id, rank, course_id, n_viewers, mean_rating
FROM (SELECT user_id, unnest([1, 2, 3, 4, 5]) AS rank FROM strangers) JOIN popular USING (rank)
