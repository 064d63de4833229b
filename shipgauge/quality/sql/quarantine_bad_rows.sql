-- uses: typed_commits, typed_pull_requests, typed_issues
SELECT * FROM (
    SELECT 'raw_commits', repo, sha, extracted_at, concat_ws(',',
        if(sha IS NULL, 'no_key', NULL),
        if(count(sha) OVER (PARTITION BY sha) > 1, 'repeated_sha', NULL),
        if(repo NOT IN (SELECT repo FROM tracked_repos), 'unknown_repo', NULL),
        if(committed_at IS NULL, 'bad_time', NULL))
    FROM typed_commits
    UNION ALL
    SELECT 'raw_pull_requests', repo, pr_number::VARCHAR, extracted_at, concat_ws(',',
        if(pr_number IS NULL, 'no_key', NULL),
        if(list_count([created_at, merged_at, closed_at]) < time_texts, 'bad_time', NULL),
        if(state IN ('open', 'closed'), NULL, 'bad_state'),
        if(known_hours < 0 OR review_comments < 0 OR commits < 0, 'negative_value', NULL))
    FROM typed_pull_requests
    UNION ALL
    SELECT 'raw_issues', repo, issue_number::VARCHAR, extracted_at, concat_ws(',',
        if(issue_number IS NULL, 'no_key', NULL),
        if(list_count([created_at, closed_at]) < time_texts, 'bad_time', NULL),
        if(state = 'closed', NULL, 'bad_state'),
        if(known_hours < 0 OR comments < 0, 'negative_value', NULL))
    FROM typed_issues
) AS screened(table_name, repo, item_key, extracted_at, reasons)
WHERE reasons <> ''
