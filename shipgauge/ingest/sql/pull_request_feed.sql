-- uses: typed_pull_updates
SELECT repo,
       row_number() OVER (PARTITION BY repo ORDER BY updated_at DESC NULLS LAST, pr_number DESC)
           AS place,
       (place + 99) // 100 AS page_no, pr_number, author_login, merged_text AS merged_at, updated_at
FROM typed_pull_updates
WHERE recency = 1 AND state = 'closed'
QUALIFY place <= 500
