-- uses: merge_features
WITH scored AS (
    SELECT is_merged, author_total_prs,
           count(*) FILTER (is_merged) OVER (PARTITION BY repo, author_login) AS author_merges
    FROM merge_features
), outcomes AS (
    SELECT threshold_pct, is_merged,
           author_merges * 100 > threshold_pct * author_total_prs AS predicted
    FROM range(0, 101, 10) AS thresholds(threshold_pct) LEFT JOIN scored ON true
)
SELECT threshold_pct,
       count(*) FILTER (predicted AND is_merged) AS true_pos,
       count(*) FILTER (predicted AND NOT is_merged) AS false_pos,
       count(*) FILTER (NOT predicted AND NOT is_merged) AS true_neg,
       count(*) FILTER (NOT predicted AND is_merged) AS false_neg,
       ifnull((true_pos + true_neg) / nullif(count(is_merged), 0), 0) AS accuracy,
       ifnull(true_pos / nullif(true_pos + false_pos, 0), 0) AS precision_score,
       ifnull(true_pos / nullif(true_pos + false_neg, 0), 0) AS recall_score,
       ifnull(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1_score
FROM outcomes
GROUP BY threshold_pct
