-- uses: typed_issues
WITH staged AS (FROM typed_issues WHERE issue_number IS NOT NULL)
SELECT check_no::BIGINT AS check_no, check_name, observed::DOUBLE AS observed,
       CASE check_no WHEN 5 THEN observed >= 500 ELSE observed = 0 END AS passed
FROM (
    SELECT 1, 'issue_number is present', count(*) - count(issue_number) FROM staged
    UNION ALL SELECT 2, 'repo is present', count(*) - count(repo) FROM staged
    UNION ALL SELECT 3, 'resolution_hours is not negative', count(*) FROM staged
              WHERE known_hours < 0
    UNION ALL SELECT 4, 'comments is not negative', count(*) FROM staged WHERE comments < 0
    UNION ALL SELECT 5, 'has 500 rows or more', count(*) FROM staged
    UNION ALL SELECT 6, 'state is closed', count(*) FROM staged
              WHERE state IS DISTINCT FROM 'closed'
) AS observations(check_no, check_name, observed)
