-- Each user's summed ratings by course, and the number of rated courses that the user lacks.
WITH ratings AS (
    SELECT *, 100 * proportion_watched AS rating
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1
), cells AS (
    SELECT user_id, course_id, sum(rating) AS total FROM ratings GROUP BY ALL
)
SELECT user_id, list(course_id ORDER BY course_id) AS course_ids,
       list(total ORDER BY course_id) AS percents,
       (SELECT count(DISTINCT course_id) FROM cells) - count(*) AS n_empty
FROM cells
GROUP BY user_id
