-- All issue updates, with the times as instants. Recency 1 marks the current version among all
-- rows, and issue_recency 1 among those that are not pull requests.
-- uses: time_patterns
SELECT issue_updates.* REPLACE (
           CASE WHEN regexp_full_match(created_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(created_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS created_at,
           CASE WHEN regexp_full_match(closed_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(closed_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS closed_at,
           timezone('UTC', updated_at) AS updated_at,
           timezone('UTC', received_at) AS received_at),
       issue_updates.created_at AS created_text, issue_updates.closed_at AS closed_text,
       author.login AS author_login,
       coalesce([label.name FOR label IN labels IF label.name IS NOT NULL], []) AS label_names,
       CASE WHEN issue_number IS NOT NULL THEN row_number() OVER (
           PARTITION BY repo, issue_number
           ORDER BY issue_updates.updated_at DESC NULLS LAST, update_id DESC) END AS recency,
       CASE WHEN issue_number IS NOT NULL AND pull_request IS NULL THEN row_number() OVER (
           PARTITION BY repo, issue_number, pull_request IS NULL
           ORDER BY issue_updates.updated_at DESC NULLS LAST, update_id DESC) END AS issue_recency
FROM issue_updates, time_patterns
