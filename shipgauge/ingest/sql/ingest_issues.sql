-- uses: fetched_items
SELECT repo, number AS issue_number, title, state, author_login,
       coalesce(array_to_string(record ->> '$.labels[*].name', ', '), '') AS labels,
       created_at, closed_at, hours AS resolution_hours,
       if(json_exists(record, 'comments'), (record ->> 'comments')::BIGINT, 0) AS comments,
       extracted_at
FROM fetched_items
WHERE feed = 'issues' AND NOT json_exists(record, 'pull_request')
