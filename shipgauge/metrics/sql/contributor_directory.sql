-- uses: staged_activity
SELECT author_login, count(DISTINCT repo) AS repos,
       count(*) FILTER (kind = 'commit') AS total_commits,
       count(*) FILTER (kind = 'pull') AS total_prs,
       count(*) FILTER (is_merged) AS merged_prs,
       count(*) FILTER (kind = 'issue') AS total_issues,
       min(happened_at) AS first_active_at, max(happened_at) AS last_active_at,
       first(repo ORDER BY rows_there DESC, repo) AS main_repo
FROM (SELECT *, count(*) OVER (PARTITION BY author_login, repo) AS rows_there FROM staged_activity)
WHERE author_login IS NOT NULL
GROUP BY author_login
