-- uses: typed_pull_requests
SELECT repo,
       CASE WHEN author_login IS NULL THEN 'unknown' WHEN author_login LIKE '%[bot]' THEN 'bot'
            ELSE 'human' END AS author_kind,
       count(*) AS merged_prs,
       count(*) FILTER (commits > 0 AND review_comments >= 0) AS measured_prs,
       count(*) FILTER (commits > 0 AND review_comments = 0) AS unreviewed_prs,
       unreviewed_prs / nullif(measured_prs, 0) AS unreviewed_share,
       round(avg(round(known_hours * 100)) FILTER (commits > 0 AND review_comments = 0)) / 100
           AS avg_unreviewed_hours,
       round(avg(round(known_hours * 100)) FILTER (commits > 0 AND review_comments > 0)) / 100
           AS avg_reviewed_hours
FROM typed_pull_requests
WHERE pr_number IS NOT NULL AND is_merged
GROUP BY repo, author_kind
