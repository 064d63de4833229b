-- All raw issues, with the times as instants.
-- uses: time_patterns
SELECT raw_issues.* REPLACE (
           CASE WHEN regexp_full_match(created_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(created_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS created_at,
           CASE WHEN regexp_full_match(closed_at, valid) THEN
               timezone('UTC', try_cast(regexp_replace(closed_at, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS closed_at),
       CASE WHEN isfinite(resolution_hours) THEN resolution_hours END AS known_hours,
       list_count([raw_issues.created_at, raw_issues.closed_at]) AS time_texts
FROM raw_issues, time_patterns
