-- The ROC curve of watch time at every distinct value; its area comes from the rank-sum identity.
WITH trials AS (
    SELECT seconds_watched AS threshold, CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label,
           rank() OVER (ORDER BY seconds_watched)
               + (count(*) OVER (PARTITION BY seconds_watched) - 1) / 2 AS mid_rank
    FROM free_trials WHERE seconds_watched IS NOT NULL
), curve AS (
    SELECT DISTINCT threshold, sum(label) OVER at_least AS tp, sum(1 - label) OVER at_least AS fp
    FROM trials WINDOW at_least AS (ORDER BY threshold DESC)
), area AS (
    SELECT (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM trials
)
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / nullif(max(tp) OVER (), 0) AS tpr,
       fp / nullif(max(fp) OVER (), 0) AS fpr, (SELECT auc FROM area) AS auc
FROM curve
