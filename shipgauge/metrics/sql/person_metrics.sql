-- uses: staged_activity, author_identities
WITH credited AS (
    SELECT staged_activity.*, coalesce(person_login, author_login) AS person_login
    FROM staged_activity
    LEFT JOIN (SELECT DISTINCT author_login, person_login FROM author_identities)
        USING (author_login)
    WHERE kind != 'commit' AND author_login IS NOT NULL
    UNION ALL BY NAME
    FROM author_identities
)
SELECT repo, person_login, count(DISTINCT author_login) AS logins,
       count(is_merged) AS total_prs,
       count(*) FILTER (is_merged) AS merged_prs,
       round(avg(merge_hundredths)) / 100 AS avg_cycle_time_hours,
       round(avg(review_comments::HUGEINT * 100)) / 100 AS avg_review_comments,
       merged_prs / total_prs AS merge_rate,
       count(*) FILTER (kind = 'issue') AS total_issues_opened,
       coalesce(round(avg(issue_hundredths)) / 100, 0) AS avg_issue_resolution_hours,
       coalesce(sum(commit_rows), 0)::BIGINT AS total_commits
FROM credited
GROUP BY repo, person_login
HAVING total_prs > 0
