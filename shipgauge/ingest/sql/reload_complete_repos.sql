-- uses: parsed_responses, ingest_snapshot
WITH feeds AS (
    SELECT repo, feed, table_name
    FROM tracked_repos, (VALUES ('commits', 'raw_commits'), ('pulls', 'raw_pull_requests'),
                                ('issues', 'raw_issues')) AS names(feed, table_name)
), gaps AS (
    SELECT repo, feed, table_name,
           coalesce(min(page_no) FILTER (is_answer AND len(records) = 0), max(page_no), 1) AS last,
           coalesce(list(page_no) FILTER (is_answer AND records IS NOT NULL), []) AS readable
    FROM feeds LEFT JOIN parsed_responses USING (repo, feed)
    GROUP BY ALL
), stored AS (
    SELECT repo, feed, count(*) AS size
    FROM (SELECT repo, 'commits' AS feed FROM raw_commits
          UNION ALL SELECT repo, 'pulls' FROM raw_pull_requests
          UNION ALL SELECT repo, 'issues' FROM raw_issues)
    GROUP BY ALL
)
SELECT repo, feed,
       CASE WHEN len(missing) > 0 THEN 'incomplete' WHEN row_count IS NULL THEN 'empty'
            ELSE 'replaced' END AS outcome,
       len(missing) AS missing_pages, missing[1] AS first_missing_page,
       coalesce(size, 0) AS rows_before,
       CASE WHEN outcome = 'replaced' THEN row_count ELSE rows_before END AS rows_after
FROM (SELECT *, [n FOR n IN range(1, last + 1) IF NOT list_contains(readable, n)] AS missing
      FROM gaps)
LEFT JOIN stored USING (repo, feed)
LEFT JOIN ingest_snapshot USING (repo, table_name)
