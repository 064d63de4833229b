-- uses: typed_commits, typed_pull_requests, typed_issues
WITH loads(table_name, repo, item_key, happened_at, loaded_text) AS (
    SELECT 'raw_commits', repo, sha, committed_at, extracted_at FROM typed_commits
    UNION ALL
    SELECT 'raw_pull_requests', repo, pr_number::VARCHAR, closed_at, extracted_at
    FROM typed_pull_requests
    UNION ALL
    SELECT 'raw_issues', repo, issue_number::VARCHAR, closed_at, extracted_at FROM typed_issues
), judged AS (
    SELECT *, try_cast(loaded_text AS TIMESTAMP) AS loaded_at,
           happened_at BETWEEN TIMESTAMP '2000-01-01' AND loaded_at AS plausible,
           CASE WHEN plausible THEN (epoch_us(loaded_at) - epoch_us(happened_at)) / 3600e6 END
               AS hours
    FROM loads
    WHERE item_key IS NOT NULL
), ranked AS (
    SELECT *, 1 = row_number() OVER (PARTITION BY table_name, repo, item_key
        ORDER BY plausible DESC NULLS LAST, loaded_at, happened_at) AS is_first
    FROM judged
)
SELECT table_name, repo, count(*) FILTER (is_first) AS items, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (is_first AND NOT plausible) AS implausible_dates,
       CASE WHEN table_name != 'raw_commits' THEN count(*) FILTER (is_first AND hours > 48) END
           AS late_items,
       max(hours) FILTER (is_first) AS max_age_at_load_hours
FROM ranked
GROUP BY table_name, repo
