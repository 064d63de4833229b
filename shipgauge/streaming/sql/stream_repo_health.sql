-- uses: typed_pull_updates, typed_issue_updates
WITH items AS (
    SELECT repo, state AS pr_state, merged_text,
           (epoch_us(merged_at) - epoch_us(created_at)) / 3600e6 AS hours
    FROM typed_pull_updates WHERE recency = 1
    UNION ALL BY NAME
    SELECT repo, state AS issue_state,
           (epoch_us(closed_at) - epoch_us(created_at)) / 3600e6 AS hours
    FROM typed_issue_updates WHERE issue_recency = 1
)
SELECT repo, count(*) FILTER (pr_state = 'open') AS open_prs,
       count(*) FILTER (pr_state = 'closed') AS closed_prs,
       count(merged_text) FILTER (pr_state = 'closed') AS merged_prs,
       avg(hours) FILTER (pr_state = 'closed') AS avg_pr_cycle_time_hours,
       count(*) FILTER (issue_state = 'open') AS open_issues,
       count(*) FILTER (issue_state = 'closed') AS closed_issues,
       avg(hours) FILTER (issue_state = 'closed') AS avg_resolution_hours
FROM items
GROUP BY repo
