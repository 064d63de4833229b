-- uses: staged_activity
SELECT if(grouping(name) = 0, 'owner', 'all') AS scope, coalesce(name, '') AS owner,
       count(DISTINCT repo) AS repos,
       count(DISTINCT author_login) FILTER (kind = 'pull') AS pr_authors,
       count(*) FILTER (kind = 'pull') AS total_prs,
       count(*) FILTER (is_merged) AS merged_prs,
       count(*) FILTER (kind = 'issue') AS total_issues,
       round(avg(merge_hundredths)) / 100 AS avg_pr_cycle_time_hours,
       round(avg(issue_hundredths)) / 100 AS avg_resolution_hours
FROM (SELECT *, split_part(repo, '/', 1) AS name FROM staged_activity WHERE kind <> 'commit')
GROUP BY ROLLUP (name)
