-- uses: typed_pull_updates
WITH merged AS (
    SELECT DISTINCT repo, pr_number, merged_at, unnest(range(7)) AS days_earlier
    FROM typed_pull_updates
    WHERE pr_number IS NOT NULL AND merged_at IS NOT NULL
)
SELECT repo, (merged_at::DATE - days_earlier::INTEGER)::TIMESTAMP AS period_start,
       period_start + INTERVAL 7 DAY AS period_end, count(*) AS merges,
       max(merged_at) AS last_merged_at
FROM merged
GROUP BY repo, period_start
