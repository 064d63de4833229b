-- uses: typed_pull_updates
SELECT received_at::DATE AS received_date, count(*) AS row_count,
       row_count - count(DISTINCT update_id) AS repeated_rows,
       row_count - count(pr_number) AS null_keys,
       row_count - count(*) FILTER (state IN ('open', 'closed')) AS bad_states,
       count(*) FILTER (review_comments < 0 OR commits < 0) AS negative_counts,
       row_count - count(created_at) AS bad_times,
       count(*) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS late_rows,
       count(author_login) / row_count AS author_share,
       null_keys + bad_states + negative_counts = 0 AND author_share >= 0.9 AS passed
FROM typed_pull_updates
GROUP BY received_date
