-- All raw commits, with the time as an instant.
-- uses: time_patterns
SELECT raw_commits.* REPLACE (
           CASE WHEN regexp_full_match(committed_at, valid) THEN
               timezone('UTC',
                        try_cast(regexp_replace(committed_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS committed_at)
FROM raw_commits, time_patterns
