-- uses: typed_commits
SELECT repo,
       row_number() OVER (PARTITION BY repo ORDER BY committed_at DESC, sha DESC NULLS LAST,
                                                     author_login DESC NULLS LAST) AS place,
       sha, author_login, committed_at
FROM typed_commits
WHERE committed_at >= TIMESTAMP '2025-03-01 06:00:00' - INTERVAL 90 DAY
QUALIFY place <= 500
