-- uses: typed_pull_updates
SELECT repo, pr_number, update_id, state, author_login, merged_text IS NOT NULL AS is_merged,
       review_comments, updated_at,
       min(received_at) OVER (PARTITION BY repo, pr_number) AS first_received_at
FROM typed_pull_updates
QUALIFY recency = 1
