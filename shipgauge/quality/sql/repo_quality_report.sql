-- uses: typed_commits, typed_pull_requests, typed_issues
SELECT table_name, repo,
       count(*) - count(item_key) AS dropped_rows,
       count(item_key) AS staged_rows,
       staged_rows - count(DISTINCT item_key) AS surplus_rows,
       count(item_key) FILTER (happened_at IS NULL) AS missing_times,
       count(item_key) FILTER (hours < 0) AS negative_hours,
       count(item_key) FILTER (author_login IS NOT NULL) / nullif(staged_rows, 0) AS author_share,
       staged_rows > 0 AND surplus_rows + missing_times + negative_hours = 0
           AND author_share >= min(least_share) AS passed
FROM (
    SELECT 'raw_commits', repo, sha, author_login, committed_at, NULL, 0.8 FROM typed_commits
    UNION ALL
    SELECT 'raw_pull_requests', repo, pr_number::VARCHAR, author_login, created_at, known_hours, 0.9
    FROM typed_pull_requests
    UNION ALL
    SELECT 'raw_issues', repo, issue_number::VARCHAR, author_login, created_at, known_hours, 0
    FROM typed_issues
) AS items(table_name, repo, item_key, author_login, happened_at, hours, least_share)
GROUP BY table_name, repo
