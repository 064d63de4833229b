-- uses: typed_pull_updates
WITH versions AS (
    SELECT repo, pr_number, updated_at,
           arg_max(if(merged_text IS NOT NULL, 'merged', coalesce(state, 'unknown')), update_id)
               AS status
    FROM typed_pull_updates
    WHERE pr_number IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM versions
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY repo, pr_number ORDER BY updated_at)
)
SELECT repo, pr_number, row_number() OVER timeline AS period_no, status, updated_at AS valid_from,
       lead(updated_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY repo, pr_number ORDER BY updated_at)
