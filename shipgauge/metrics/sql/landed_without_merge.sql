WITH items AS (
    SELECT repo, pr_number, count(merged_at) > 0 AS merged
    FROM raw_pull_requests
    WHERE pr_number IS NOT NULL
    GROUP BY ALL
), landings AS (
    SELECT *, NOT merged AND EXISTS (
        FROM raw_commits
        WHERE repo = items.repo AND sha IS NOT NULL
          AND ends_with(split_part(message, chr(10), 1), '(#' || pr_number || ')')) AS landed
    FROM items
)
SELECT repo, count(*) AS pull_requests, count(*) FILTER (merged) AS merged_prs,
       count(*) FILTER (landed) AS landed_prs, merged_prs / pull_requests AS merge_rate,
       (merged_prs + landed_prs) / pull_requests AS accepted_rate
FROM landings
GROUP BY repo
