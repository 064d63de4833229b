-- uses: validate_commits, validate_pull_requests, validate_issues
SELECT coalesce(name, 'total') AS suite,
       (sum(observed) FILTER (check_name LIKE 'has % rows%'))::BIGINT AS rows_checked,
       count(*) AS checks,
       count(*) FILTER (verdicts.passed) AS passed,
       count(*) FILTER (NOT verdicts.passed) AS failed
FROM (
    SELECT 'stg_commits' AS name, * FROM validate_commits
    UNION ALL SELECT 'stg_pull_requests', * FROM validate_pull_requests
    UNION ALL SELECT 'stg_issues', * FROM validate_issues
) AS verdicts
GROUP BY ROLLUP (name)
