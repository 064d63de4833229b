-- uses: repo_health_metrics, insight_context, developer_metrics
SELECT 'repositories' AS section,
       row_number() OVER (ORDER BY avg_weekly_deploys DESC, repo) AS place,
       repo, NULL AS author_login, merged_prs / total_prs AS merge_rate,
       printf('%s | %d | %d | %s | %.2f | %.2f | %d | %.2f', repo, total_prs, merged_prs,
              coalesce(printf('%.2f', avg_pr_cycle_time_hours), 'n/a'), avg_resolution_hours,
              avg_weekly_deploys, total_issues, merge_rate) AS line
FROM repo_health_metrics
UNION ALL
SELECT section, place, repo, author_login, merge_rate, line
FROM insight_context JOIN developer_metrics USING (repo, author_login)
