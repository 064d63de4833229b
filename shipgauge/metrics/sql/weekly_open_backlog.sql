-- uses: stg_pull_requests, stg_issues
WITH items AS (
    SELECT repo, true AS is_pr, min(created_at) AS opened, max(closed_at) AS closed
    FROM stg_pull_requests GROUP BY repo, pr_number
    UNION ALL
    SELECT repo, false, min(created_at), max(closed_at) FROM stg_issues GROUP BY repo, issue_number
), sundays AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2025-02-23', opened, -INTERVAL 7 DAY)) AS sunday
    FROM items
)
SELECT repo, sunday::DATE AS week_start, count(*) FILTER (is_pr) AS open_prs,
       count(*) FILTER (NOT is_pr) AS open_issues,
       date_sub('day', min(opened), sunday) AS oldest_open_days
FROM sundays
WHERE closed IS NULL OR closed > sunday
GROUP BY repo, sunday
