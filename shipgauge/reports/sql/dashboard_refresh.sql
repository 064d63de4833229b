-- uses: repo_health_metrics, repo_scorecards, ranked_contributors
SELECT 'contributors' AS panel, overall AS place, repo, author_login, merge_rate AS metric_value
FROM ranked_contributors WHERE overall <= 20
UNION ALL
SELECT 'scorecards', place, repo, NULL, avg_weekly_deploys FROM repo_scorecards
UNION ALL
SELECT 'merge_rate', place, repo, NULL, merge_rate FROM repo_scorecards
UNION ALL
SELECT 'cycle_time', row_number() OVER (ORDER BY avg_pr_cycle_time_hours NULLS LAST, repo), repo,
       NULL, avg_pr_cycle_time_hours
FROM repo_health_metrics
UNION ALL
SELECT 'resolution_time', row_number() OVER (ORDER BY avg_resolution_hours DESC, repo), repo,
       NULL, avg_resolution_hours
FROM repo_health_metrics
