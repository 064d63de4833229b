-- uses: ranked_contributors
SELECT overall AS place, author_login, repo, total_prs, merged_prs, avg_cycle_time_hours,
       merge_rate, avg_review_comments
FROM ranked_contributors
WHERE overall <= 10
