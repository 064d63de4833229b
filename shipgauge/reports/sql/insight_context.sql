-- uses: repo_health_metrics, ranked_contributors
SELECT 'repositories' AS section,
       row_number() OVER (ORDER BY avg_pr_cycle_time_hours NULLS FIRST, repo) AS place,
       repo, NULL AS author_login,
       printf('%s | %d | %d | %s | %.2f | %.2f | %d', repo, total_prs, merged_prs,
              coalesce(printf('%.2f', avg_pr_cycle_time_hours), 'n/a'), avg_resolution_hours,
              avg_weekly_deploys, total_issues) AS line
FROM repo_health_metrics
UNION ALL
SELECT 'contributors', overall, repo, author_login,
       printf('%s | %s | %d | %d | %s | %.2f | %s', author_login, repo, total_prs, merged_prs,
              coalesce(printf('%.2f', avg_cycle_time_hours), 'n/a'), merge_rate,
              coalesce(printf('%.2f', avg_review_comments), 'n/a'))
FROM ranked_contributors
WHERE overall <= 10
