-- Confusion counts and rates, by label, of the rule that idle subscribers stay idle.
WITH outcomes AS (
    SELECT CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS truth,
           CASE WHEN last_month_views > 0 THEN 0 ELSE 1 END AS guess
    FROM chapter_views WHERE NOT is_cancelled
), counts AS (
    SELECT label,
           (SELECT count(*) FROM outcomes WHERE truth = label AND guess = label) AS tp,
           (SELECT count(*) FROM outcomes WHERE truth != label AND guess = label) AS fp,
           (SELECT count(*) FROM outcomes WHERE truth = label AND guess != label) AS fn,
           (SELECT count(*) FROM outcomes WHERE truth != label AND guess != label) AS tn
    FROM (VALUES (0), (1)) AS both_labels(label)
), rates AS (
    SELECT *, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
           tp / nullif(tp + fp, 0) AS "precision",
           (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
    FROM counts
)
SELECT own.*, own.tpr / nullif(own.tpr + other.fpr, 0) AS positive_correctness
FROM rates own JOIN rates other ON other.label = 1 - own.label
