-- uses: stg_commits
SELECT repo, author_login, commit_year, commit_week, count(*) AS weekly_commits
FROM stg_commits
WHERE author_login IS NOT NULL
GROUP BY ALL
