-- uses: ingest_commits, ingest_pull_requests, ingest_issues
SELECT table_name, repo, count(*) AS row_count, count(item_key) AS rows_with_key,
       count(DISTINCT item_key) AS distinct_keys, count(author_login) AS rows_with_author
FROM (
    SELECT 'raw_commits', repo, sha, author_login FROM ingest_commits
    UNION ALL
    SELECT 'raw_pull_requests', repo, pr_number::VARCHAR, author_login FROM ingest_pull_requests
    UNION ALL
    SELECT 'raw_issues', repo, issue_number::VARCHAR, author_login FROM ingest_issues
) AS items(table_name, repo, item_key, author_login)
GROUP BY ALL
