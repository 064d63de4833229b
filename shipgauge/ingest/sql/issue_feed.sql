-- uses: typed_issue_updates
SELECT repo,
       row_number() OVER (PARTITION BY repo ORDER BY updated_at DESC NULLS LAST, issue_number DESC)
           AS place,
       issue_number, author_login, coalesce(array_to_string(label_names, ', '), '') AS labels,
       updated_at
FROM typed_issue_updates
WHERE recency = 1 AND state = 'closed'
QUALIFY place <= 500 AND pull_request IS NULL
