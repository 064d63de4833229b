-- uses: ingest_pull_requests
WITH sides AS (
    SELECT side, repo, pr_number,
           (state, merged_at, closed_at, review_comments, commits, additions, deletions) AS content
    FROM (SELECT 'old' AS side, * FROM raw_pull_requests
          UNION ALL SELECT 'new', * FROM ingest_pull_requests)
    WHERE pr_number IS NOT NULL
)
SELECT repo, pr_number,
       count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
       CASE WHEN old_rows = 0 THEN 'added'
            WHEN new_rows = 0 THEN 'dropped'
            WHEN list_sort(list(DISTINCT content) FILTER (side = 'old')) IS NOT DISTINCT FROM
                 list_sort(list(DISTINCT content) FILTER (side = 'new')) THEN 'same'
            ELSE 'changed' END AS change_type
FROM sides
GROUP BY repo, pr_number
