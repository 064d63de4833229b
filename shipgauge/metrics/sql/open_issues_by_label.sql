-- uses: typed_issue_updates
WITH labelled AS (
    SELECT repo, created_at,
           unnest(if(len(label_names) > 0, list_distinct(label_names), [NULL])) AS label
    FROM typed_issue_updates
    WHERE recency = 1 AND pull_request IS NULL AND state = 'open'
)
SELECT repo, label, count(*) AS open_issues, min(created_at) AS oldest_created_at,
       count(*) FILTER (created_at + INTERVAL 48 HOUR
                        < (SELECT max(received_at) FROM typed_issue_updates)) AS older_than_48h
FROM labelled
GROUP BY repo, label
