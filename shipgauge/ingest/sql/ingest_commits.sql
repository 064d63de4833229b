-- uses: fetched_records
SELECT repo, record ->> 'sha' AS sha,
       record ->> '$.author.login' AS author_login,
       record ->> '$.commit.author.name' AS author_name,
       left(coalesce(record ->> '$.commit.message', ''), 500) AS message,
       record ->> '$.commit.author.date' AS committed_at,
       extracted_at
FROM fetched_records
WHERE feed = 'commits'
