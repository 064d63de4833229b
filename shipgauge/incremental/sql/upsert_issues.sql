-- uses: typed_issue_updates
WITH winners AS (FROM typed_issue_updates WHERE issue_recency = 1)
FROM raw_issues ANTI JOIN winners USING (repo, issue_number)
UNION ALL
SELECT repo, issue_number, left(coalesce(title, ''), 300), state, author_login,
       coalesce(array_to_string(label_names, ', '), ''), created_text, closed_text,
       printf('%.2f', (epoch_us(closed_at) - epoch_us(created_at)) / 1e6 / 3600)::DOUBLE,
       comments, strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f')
FROM winners
WHERE state = 'closed'
