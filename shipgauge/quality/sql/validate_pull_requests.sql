-- uses: typed_pull_requests
WITH staged AS (FROM typed_pull_requests WHERE pr_number IS NOT NULL)
SELECT check_no::BIGINT AS check_no, check_name, observed::DOUBLE AS observed,
       coalesce(CASE check_no WHEN 7 THEN observed BETWEEN 2000 AND 3000 WHEN 8 THEN observed >= 0.9
                ELSE observed = 0 END, false) AS passed
FROM (
    SELECT 1, 'pr_number is present', count(*) - count(pr_number) FROM staged
    UNION ALL SELECT 2, 'repo is present', count(*) - count(repo) FROM staged
    UNION ALL SELECT 3, 'state is open or closed', count(*) FROM staged
              WHERE state IS NULL OR state NOT IN ('open', 'closed')
    UNION ALL SELECT 4, 'cycle_time_hours is not negative', count(*) FROM staged
              WHERE known_hours < 0
    UNION ALL SELECT 5, 'review_comments is not negative', count(*) FROM staged
              WHERE review_comments < 0
    UNION ALL SELECT 6, 'commits is not negative', count(*) FROM staged WHERE commits < 0
    UNION ALL SELECT 7, 'has 2000 to 3000 rows', count(*) FROM staged
    UNION ALL SELECT 8, 'author_login is present in 90% of rows',
                     count(author_login) / nullif(count(*), 0) FROM staged
    UNION ALL SELECT 9, 'merged_at is present where is_merged', count(*) FROM staged
              WHERE is_merged AND merged_at IS NULL
) AS observations(check_no, check_name, observed)
