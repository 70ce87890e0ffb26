-- For each course, the five that share a viewer with it and whose ratings correlate most.
WITH ratings AS (
    SELECT *, 100 * proportion_watched AS rating
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1
), cells AS (
    SELECT user_id, course_id, avg(rating) AS x FROM ratings GROUP BY ALL
), sums AS (
    SELECT course_id, (SELECT count(DISTINCT user_id) FROM cells) AS n, sum(x) AS total,
           sum(x * x) AS squares, count(*) AS n_filled, min(x) AS low, max(x) AS high
    FROM cells GROUP BY course_id
), varying AS (
    SELECT *, sqrt(n * squares - total * total) AS norm
    FROM sums WHERE high > CASE WHEN n_filled < n THEN 0 ELSE low END
), products AS (
    SELECT a.course_id, b.course_id AS related_course_id, count(*) AS n_shared,
           sum(a.x * b.x) AS product
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.course_id != b.course_id
    GROUP BY ALL
), pairs AS (
    SELECT p.*, (a.n * product - a.total * b.total) / (a.norm * b.norm) AS correlation
    FROM products p
    JOIN varying a ON a.course_id = p.course_id
    JOIN varying b ON b.course_id = p.related_course_id
)
SELECT course_id,
       row_number() OVER (PARTITION BY course_id
                          ORDER BY round(correlation, 9) DESC, related_course_id)::INTEGER AS rank,
       related_course_id, n_shared, correlation
FROM pairs
QUALIFY rank <= 5
