-- uses: repo_health_metrics
SELECT row_number() OVER (ORDER BY avg_weekly_deploys DESC, repo) AS place,
       repo, total_prs, merged_prs, avg_pr_cycle_time_hours, avg_resolution_hours,
       avg_weekly_deploys, total_issues
FROM repo_health_metrics
