-- uses: typed_commits
SELECT sha, repo, author_login, author_name, message, committed_at,
       committed_at::DATE AS commit_date,
       strftime(committed_at, '%U')::BIGINT AS commit_week,
       year(committed_at) AS commit_year
FROM typed_commits
WHERE sha IS NOT NULL
