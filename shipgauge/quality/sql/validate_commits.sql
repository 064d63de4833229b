-- uses: stg_commits
SELECT check_no::BIGINT AS check_no, check_name, observed::DOUBLE AS observed,
       coalesce(CASE check_no WHEN 6 THEN observed >= 0.8 WHEN 7 THEN observed >= 2000
                ELSE observed = 0 END, false) AS passed
FROM (
    SELECT 1, 'sha is present', count(*) - count(sha) FROM stg_commits
    UNION ALL SELECT 2, 'sha identifies each row', count(*) - count(DISTINCT sha) FROM stg_commits
    UNION ALL SELECT 3, 'repo is present', count(*) - count(repo) FROM stg_commits
    UNION ALL SELECT 4, 'committed_at is present', count(*) - count(committed_at) FROM stg_commits
    UNION ALL SELECT 5, 'repo is listed', count(*)
              FROM stg_commits ANTI JOIN tracked_repos USING (repo)
    UNION ALL SELECT 6, 'author_login is present in 80% of rows',
                     count(author_login) / nullif(count(*), 0) FROM stg_commits
    UNION ALL SELECT 7, 'has 2000 rows or more', count(*) FROM stg_commits
) AS observations(check_no, check_name, observed)
