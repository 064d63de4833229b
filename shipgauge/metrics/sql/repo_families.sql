WITH RECURSIVE copies AS (
    SELECT repo, sha, count(*) OVER (PARTITION BY sha) AS holders
    FROM (SELECT DISTINCT repo, sha FROM raw_commits WHERE sha IS NOT NULL)
), links AS (
    SELECT DISTINCT here.repo AS other, there.repo AS next
    FROM copies AS here JOIN copies AS there USING (sha)
), reached(repo, other) AS (
    SELECT repo, repo FROM copies
    UNION
    SELECT repo, next FROM reached JOIN links USING (other)
), members AS (
    FROM copies JOIN (SELECT repo, min(other) AS family FROM reached GROUP BY repo) USING (repo)
), families AS (
    SELECT family, count(DISTINCT repo) AS family_size, count(DISTINCT sha) AS family_commits
    FROM members
    GROUP BY family
)
SELECT repo, family, family_size, count(*) AS repo_commits,
       count(*) FILTER (holders = 1) AS own_commits, family_commits
FROM members JOIN families USING (family)
GROUP BY ALL
