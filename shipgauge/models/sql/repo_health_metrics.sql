-- uses: staged_activity
SELECT repo,
       count(is_merged) AS total_prs,
       count(*) FILTER (is_merged) AS merged_prs,
       round(avg(merge_hundredths)) / 100 AS avg_pr_cycle_time_hours,
       count(*) FILTER (whole_hours <= 24) AS prs_merged_within_24h,
       count(*) FILTER (kind = 'issue') AS total_issues,
       coalesce(round(avg(issue_hundredths)) / 100, 0) AS avg_resolution_hours,
       count(*) FILTER (issue_hundredths <= 4800) AS issues_resolved_within_48h,
       merged_prs AS total_merges_to_main,
       round(merged_prs * 100 / 12) / 100 AS avg_weekly_deploys
FROM staged_activity
GROUP BY repo
HAVING total_prs > 0
