-- uses: stg_pull_requests, developer_metrics
SELECT repo, pr_number, author_login, cycle_time_hours, review_comments, commits, additions,
       deletions, is_merged,
       ifnull(avg_cycle_time_hours, 0) AS author_avg_cycle_time,
       merge_rate AS author_merge_rate,
       ifnull(avg_review_comments, 0) AS author_avg_review_comments,
       total_prs AS author_total_prs
FROM stg_pull_requests JOIN developer_metrics USING (repo, author_login)
