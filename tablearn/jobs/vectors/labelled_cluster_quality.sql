-- Size, centre, cost and mean silhouette of each label, in squared distances.
WITH points AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), coordinates AS (
    SELECT vec_id, label, unnest(range(64)) AS axis, unnest(point) AS x FROM points
), axes AS (
    SELECT label AS cluster, axis, count(*) AS n, avg(x) AS mean, var_pop(x) AS spread
    FROM coordinates WHERE label IS NOT NULL GROUP BY ALL
), clusters AS (
    SELECT cluster AS label, max(n) AS size, list(mean ORDER BY axis) AS centre,
           sum(n * spread) AS cost
    FROM axes GROUP BY cluster
), mean_distances AS (
    SELECT vec_id, label, cluster, n, sum((x - mean) ** 2 + spread) AS distance
    FROM coordinates JOIN axes USING (axis) WHERE label IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT label, max(distance * n / nullif(n - 1, 0)) FILTER (cluster = label) AS a,
           min(distance) FILTER (cluster != label) AS b
    FROM mean_distances GROUP BY vec_id, label
), silhouettes AS (
    SELECT label, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                       ELSE (b - a) / greatest(a, b) END AS s
    FROM sides
)
SELECT label, size, centre, cost, avg(s) AS silhouette,
       (SELECT avg(s) FROM silhouettes) AS overall_silhouette
FROM clusters JOIN silhouettes USING (label)
GROUP BY label, size, centre, cost
