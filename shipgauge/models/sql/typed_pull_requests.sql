-- All raw pull requests, with the times as instants.
-- uses: time_patterns
SELECT raw_pull_requests.* REPLACE (
           CASE WHEN regexp_full_match(created_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(created_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS created_at,
           CASE WHEN regexp_full_match(merged_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(merged_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS merged_at,
           CASE WHEN regexp_full_match(closed_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(closed_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS closed_at),
       raw_pull_requests.merged_at IS NOT NULL AS is_merged,
       CASE WHEN isfinite(cycle_time_hours) THEN cycle_time_hours END AS known_hours,
       list_count([raw_pull_requests.created_at, raw_pull_requests.merged_at,
                   raw_pull_requests.closed_at]) AS time_texts
FROM raw_pull_requests, time_patterns
