-- All pull request updates, with the times as instants; recency 1 marks the current version.
-- uses: time_patterns
SELECT pull_updates.* REPLACE (
           CASE WHEN regexp_full_match(created_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(created_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS created_at,
           CASE WHEN regexp_full_match(merged_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(merged_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS merged_at,
           timezone('UTC', updated_at) AS updated_at,
           timezone('UTC', received_at) AS received_at),
       pull_updates.created_at AS created_text, pull_updates.merged_at AS merged_text,
       author.login AS author_login,
       CASE WHEN pr_number IS NOT NULL THEN row_number() OVER (
           PARTITION BY repo, pr_number
           ORDER BY pull_updates.updated_at DESC NULLS LAST, update_id DESC) END AS recency
FROM pull_updates, time_patterns
