-- uses: typed_pull_requests
SELECT repo,
       CASE WHEN lines IS NULL OR lines <= 0 THEN 'unknown' WHEN lines < 10 THEN 'xs'
            WHEN lines < 100 THEN 's' WHEN lines < 1000 THEN 'm' ELSE 'l' END AS size_band,
       count(*) AS total_prs, avg(is_merged::INTEGER) AS merge_rate,
       avg(review_comments) AS avg_review_comments,
       quantile_cont(known_hours, 0.5) AS p50_hours, quantile_cont(known_hours, 0.9) AS p90_hours
FROM (SELECT *, additions::HUGEINT + deletions AS lines FROM typed_pull_requests)
WHERE pr_number IS NOT NULL
GROUP BY ALL
