-- uses: merge_features
SELECT repo, pr_number, is_merged::BIGINT AS label,
       coalesce(review_comments, median(review_comments::DOUBLE) OVER (), 0) AS review_comments,
       coalesce(commits, median(commits::DOUBLE) OVER (), 0) AS commits,
       coalesce(additions, median(additions::DOUBLE) OVER (), 0) AS additions,
       coalesce(deletions, median(deletions::DOUBLE) OVER (), 0) AS deletions,
       author_avg_cycle_time, author_merge_rate, author_avg_review_comments,
       author_total_prs::DOUBLE AS author_total_prs
FROM merge_features
