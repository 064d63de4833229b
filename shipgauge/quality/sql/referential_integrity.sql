-- uses: staged_activity, developer_metrics
SELECT repo,
       count(*) FILTER (kind = 'commit') AS total_commits,
       count(*) FILTER (kind = 'pull') AS total_prs,
       count(*) FILTER (kind = 'issue') AS total_issues,
       count(*) FILTER (kind = 'issue' AND merge_rate IS NULL) AS uncovered_issues,
       CASE WHEN repo NOT IN (SELECT repo FROM tracked_repos) THEN 'untracked'
            WHEN count(kind) = 0 THEN 'no_data'
            WHEN count(is_merged) = 0 THEN 'not_in_marts'
            ELSE 'ok' END AS finding
FROM (FROM staged_activity UNION ALL BY NAME SELECT repo FROM tracked_repos)
LEFT JOIN developer_metrics USING (repo, author_login)
GROUP BY repo
