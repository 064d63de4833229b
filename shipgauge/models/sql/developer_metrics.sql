-- uses: staged_activity
SELECT repo, author_login,
       count(is_merged) AS total_prs,
       count(*) FILTER (is_merged) AS merged_prs,
       round(avg(merge_hundredths)) / 100 AS avg_cycle_time_hours,
       round(avg(review_comments::HUGEINT * 100)) / 100 AS avg_review_comments,
       merged_prs / total_prs AS merge_rate,
       count(*) FILTER (kind = 'issue') AS total_issues_opened,
       coalesce(round(avg(issue_hundredths)) / 100, 0) AS avg_issue_resolution_hours
FROM staged_activity
WHERE author_login IS NOT NULL
GROUP BY repo, author_login
HAVING total_prs > 0
