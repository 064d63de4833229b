-- The active rows of the developer mart, with their place overall and within their repository.
-- uses: developer_metrics
SELECT *,
       row_number() OVER (ORDER BY merge_rate DESC, total_prs DESC, repo, author_login) AS overall,
       row_number() OVER (PARTITION BY repo ORDER BY merge_rate DESC, total_prs DESC, author_login)
           AS in_repo
FROM developer_metrics
WHERE total_prs >= 5
