-- Every staged commit, pull request and issue as one row of a common shape.
-- uses: typed_commits, typed_pull_requests, typed_issues
SELECT 'commit' AS kind, repo, author_login, committed_at AS happened_at
FROM typed_commits WHERE sha IS NOT NULL
UNION ALL BY NAME
SELECT 'pull' AS kind, repo, author_login, created_at AS happened_at, is_merged, review_comments,
       round(known_hours * 100) AS merge_hundredths,
       date_sub('hour', created_at, merged_at) AS whole_hours
FROM typed_pull_requests WHERE pr_number IS NOT NULL
UNION ALL BY NAME
SELECT 'issue' AS kind, repo, author_login, created_at AS happened_at,
       round(known_hours * 100) AS issue_hundredths
FROM typed_issues WHERE issue_number IS NOT NULL
