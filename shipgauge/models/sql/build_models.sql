-- uses: stg_commits, stg_pull_requests, stg_issues, developer_metrics, repo_health_metrics
SELECT model_name, repo, stored_as, count(*) AS row_count, sum(total_prs)::BIGINT AS total_prs
FROM (
    SELECT 'stg_commits', repo, 'view', NULL FROM stg_commits
    UNION ALL SELECT 'stg_pull_requests', repo, 'view', NULL FROM stg_pull_requests
    UNION ALL SELECT 'stg_issues', repo, 'view', NULL FROM stg_issues
    UNION ALL SELECT 'developer_metrics', repo, 'table', total_prs FROM developer_metrics
    UNION ALL SELECT 'repo_health_metrics', repo, 'table', total_prs FROM repo_health_metrics
) AS models(model_name, repo, stored_as, total_prs)
GROUP BY ALL
