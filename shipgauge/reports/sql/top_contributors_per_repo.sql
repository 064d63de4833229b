-- uses: ranked_contributors
SELECT repo, in_repo AS place, author_login, total_prs, merged_prs, avg_cycle_time_hours,
       merge_rate, avg_review_comments
FROM ranked_contributors
WHERE in_repo <= 10
