-- uses: typed_pull_updates
FROM raw_pull_requests ANTI JOIN pull_updates USING (repo, pr_number)
UNION ALL
SELECT repo, pr_number, left(coalesce(title, ''), 300), state, author_login, created_text,
       merged_text, closed_at,
       printf('%.2f', (epoch_us(merged_at) - epoch_us(created_at)) / 1e6 / 3600)::DOUBLE,
       review_comments, commits, additions, deletions,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f')
FROM typed_pull_updates
WHERE recency = 1 AND state = 'closed'
