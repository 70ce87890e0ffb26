-- For each whole vector, the label whose mean is nearest.
WITH points AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), coordinates AS (
    SELECT vec_id, label, unnest(range(64)) AS axis, unnest(point) AS x FROM points
), centres AS (
    SELECT label AS cluster, axis, avg(x) AS mean
    FROM coordinates WHERE label IS NOT NULL GROUP BY ALL
), distances AS (
    SELECT vec_id, label, cluster, sum((x - mean) ** 2) AS distance
    FROM coordinates JOIN centres USING (axis) GROUP BY ALL
)
SELECT DISTINCT ON (vec_id) *, cluster != label AS moved
FROM distances
ORDER BY vec_id, distance, cluster
