SELECT sha, count(*) AS row_count, count(DISTINCT repo) AS repos, min(repo) AS first_repo,
       CASE repos WHEN 1 THEN 'reloaded' WHEN row_count THEN 'shared' ELSE 'both' END AS cause
FROM raw_commits
WHERE sha IS NOT NULL
GROUP BY sha
HAVING row_count > 1
