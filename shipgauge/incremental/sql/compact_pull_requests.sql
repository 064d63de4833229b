SELECT *, count(*) OVER (PARTITION BY repo, pr_number) AS loaded_rows
FROM raw_pull_requests
WHERE pr_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY repo, pr_number
    ORDER BY extracted_at DESC, title DESC, state DESC, author_login DESC, created_at DESC,
             merged_at DESC, closed_at DESC, cycle_time_hours DESC, review_comments DESC,
             commits DESC, additions DESC, deletions DESC)
