-- uses: stg_commits
SELECT repo, commit_year, commit_week, count(*) AS weekly_commit_count,
       count(DISTINCT author_login) AS active_contributors
FROM stg_commits
GROUP BY ALL
