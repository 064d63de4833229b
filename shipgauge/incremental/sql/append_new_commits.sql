-- uses: ingest_commits
WITH fetched AS (
    SELECT DISTINCT repo, sha FROM ingest_commits WHERE sha IS NOT NULL
), counted AS (
    SELECT repo, 'before' AS kind FROM raw_commits
    UNION ALL SELECT repo, 'known' FROM fetched SEMI JOIN raw_commits USING (repo, sha)
    UNION ALL SELECT repo, 'new' FROM fetched ANTI JOIN raw_commits USING (repo, sha)
)
SELECT repo, count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'known') AS already_stored,
       count(*) FILTER (kind = 'new') AS rows_added, rows_before + rows_added AS rows_after
FROM counted
GROUP BY repo
