-- uses: stg_pull_requests
WITH merged AS (
    SELECT repo, min(merged_at)::DATE - dayofweek(min(merged_at))::INTEGER AS sunday
    FROM stg_pull_requests
    WHERE merged_at IS NOT NULL
    GROUP BY repo, pr_number
), weeks AS (
    SELECT repo,
           unnest(generate_series(min(sunday), max(sunday), INTERVAL 7 DAY))::DATE AS week_start
    FROM merged
    GROUP BY repo
)
SELECT repo, week_start, count(*) FILTER (sunday = week_start) AS merges,
       count(*) FILTER (sunday BETWEEN week_start - 77 AND week_start) AS merges_12w,
       round(merges_12w * 100 / 12) / 100 AS avg_weekly_deploys
FROM weeks JOIN merged USING (repo)
GROUP BY repo, week_start
