-- The features of pull requests that are still open, filled from the training rows.
-- uses: typed_pull_updates, merge_features, developer_metrics
WITH medians AS (
    SELECT median(COLUMNS('^(review_comments|commits|additions|deletions)$')::DOUBLE)
    FROM merge_features
)
SELECT repo, pr_number,
       coalesce(own.review_comments, medians.review_comments, 0) AS review_comments,
       coalesce(own.commits, medians.commits, 0) AS commits,
       coalesce(own.additions, medians.additions, 0) AS additions,
       coalesce(own.deletions, medians.deletions, 0) AS deletions,
       coalesce(avg_cycle_time_hours, 0) AS author_avg_cycle_time,
       coalesce(merge_rate, 0) AS author_merge_rate,
       coalesce(avg_review_comments, 0) AS author_avg_review_comments,
       coalesce(total_prs, 0)::DOUBLE AS author_total_prs
FROM typed_pull_updates AS own LEFT JOIN developer_metrics USING (repo, author_login), medians
WHERE recency = 1 AND state = 'open' AND author_login IS NOT NULL
