-- uses: repo_health_metrics
SELECT repo, row_number() OVER (ORDER BY avg_weekly_deploys DESC, repo) AS place,
       string_split(repo, '/')[2] AS short_name, total_prs, merged_prs,
       merged_prs / total_prs AS merge_rate, avg_weekly_deploys,
       printf('%.1f deploys/wk', avg_weekly_deploys) AS deploys_label,
       merged_prs || ' PRs merged' AS merged_label
FROM repo_health_metrics
