-- ROC-AUC from the positives' mid-ranks (the Mann-Whitney statistic).
-- uses: imputed_features
WITH cells AS (
    UNPIVOT imputed_features ON COLUMNS(* EXCLUDE (repo, pr_number, label))
    INTO NAME feature VALUE score
), ranked AS (
    SELECT feature, label,
           rank() OVER (PARTITION BY feature ORDER BY score)
               + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM cells
), features AS (
    SELECT unnest(['review_comments', 'commits', 'additions', 'deletions', 'author_avg_cycle_time',
                   'author_merge_rate', 'author_avg_review_comments', 'author_total_prs'])
               AS feature
)
SELECT feature, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM features LEFT JOIN ranked USING (feature)
GROUP BY feature
