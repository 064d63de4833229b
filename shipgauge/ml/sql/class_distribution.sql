-- uses: merge_features
SELECT is_merged::BIGINT AS label, count(*) AS examples,
       examples / (SELECT count(*) FROM merge_features) AS share,
       count(*) FILTER (list_count([review_comments, commits, additions, deletions]) < 4)
           AS with_null_count,
       count(*) FILTER (review_comments = 0 AND commits = 0 AND additions = 0 AND deletions = 0)
           AS with_zero_counts
FROM merge_features
GROUP BY label
