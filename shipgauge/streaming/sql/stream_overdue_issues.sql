-- uses: typed_issue_updates
SELECT repo, issue_number, min(created_at) + INTERVAL 48 HOUR AS due_at,
       min(closed_at) AS first_closed_at,
       CASE WHEN first_closed_at > due_at THEN 'closed_late'
            WHEN first_closed_at IS NULL AND max(clock) > due_at THEN 'still_open' END AS finding
FROM (SELECT *, max(received_at) OVER () AS clock FROM typed_issue_updates)
WHERE pull_request IS NULL AND issue_number IS NOT NULL
GROUP BY repo, issue_number
HAVING finding IS NOT NULL
