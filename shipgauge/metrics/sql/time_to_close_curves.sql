-- As of 2025-04-01 06:00 UTC.
-- uses: time_patterns
WITH sightings(kind, repo, number, created_at, closed_at) AS (
    SELECT 'pull_request', repo, pr_number, created_at, closed_at FROM raw_pull_requests
    UNION SELECT 'pull_request', repo, pr_number, created_at, closed_at FROM pull_updates
    UNION SELECT 'issue', repo, issue_number, created_at, closed_at FROM raw_issues
    UNION SELECT 'issue', repo, issue_number, created_at, closed_at FROM issue_updates
          WHERE pull_request IS NULL
), times AS (
    SELECT *, epoch_us(TIMESTAMP '2025-04-01 06:00:00') AS as_of,
           epoch_us(try_cast(regexp_replace(written, zoneless, '\0Z') AS TIMESTAMPTZ)) AS micros
    FROM (UNPIVOT sightings ON created_at, closed_at INTO NAME event VALUE written), time_patterns
    WHERE number IS NOT NULL AND regexp_full_match(written, valid)
), items AS (
    SELECT kind, repo, min(micros) FILTER (event = 'closed_at') AS closed,
           coalesce(closed, as_of) - min(micros) FILTER (event = 'created_at') AS lived,
           lived // 86400000000 AS age
    FROM times
    WHERE micros <= as_of
    GROUP BY kind, repo, number, as_of
    HAVING lived >= 0
), steps AS (
    SELECT kind, repo, age_days, count(*) AS at_risk,
           count(closed) FILTER (age = age_days) AS closed_items
    FROM (SELECT DISTINCT kind, repo, age AS age_days FROM items WHERE closed IS NOT NULL)
    JOIN items USING (kind, repo)
    WHERE age >= age_days
    GROUP BY ALL
)
SELECT *, product(1 - closed_items / at_risk) OVER (PARTITION BY kind, repo ORDER BY age_days)
              AS open_share
FROM steps
