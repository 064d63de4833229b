-- uses: fetched_items
SELECT repo, number AS pr_number, title, state, author_login, created_at,
       record ->> 'merged_at' AS merged_at, closed_at, hours AS cycle_time_hours,
       if(json_exists(record, 'review_comments'), (record ->> 'review_comments')::BIGINT, 0)
           AS review_comments,
       if(json_exists(record, 'commits'), (record ->> 'commits')::BIGINT, 0) AS commits,
       if(json_exists(record, 'additions'), (record ->> 'additions')::BIGINT, 0) AS additions,
       if(json_exists(record, 'deletions'), (record ->> 'deletions')::BIGINT, 0) AS deletions,
       extracted_at
FROM fetched_items
WHERE feed = 'pulls'
