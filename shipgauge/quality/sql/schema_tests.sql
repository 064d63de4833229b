-- uses: stg_commits, stg_pull_requests, stg_issues
WITH nulls AS (
    UNPIVOT (
        SELECT 'stg_commits' AS table_name,
               count(*) - count(COLUMNS(['sha', 'repo', 'committed_at'])) FROM stg_commits
        UNION ALL BY NAME
        SELECT 'stg_pull_requests' AS table_name,
               count(*) - count(COLUMNS(['pr_number', 'repo', 'cycle_time_hours']))
        FROM stg_pull_requests
        UNION ALL BY NAME
        SELECT 'stg_issues' AS table_name,
               count(*) - count(COLUMNS(['issue_number', 'repo'])) FROM stg_issues
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE failures
), tests AS (
    SELECT table_name, column_name, 'not_null' AS test_name,
           if(column_name = 'cycle_time_hours', 'warn', 'error') AS severity, failures
    FROM nulls
    UNION ALL
    SELECT 'stg_commits', 'sha', 'unique', 'error', count(*)
    FROM (SELECT sha FROM stg_commits GROUP BY sha HAVING count(*) > 1)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
              AS status,
       NOT EXISTS (FROM tests WHERE severity = 'error' AND failures > 0) AS gate_open
FROM tests
