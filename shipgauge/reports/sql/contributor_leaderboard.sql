-- uses: ranked_contributors
SELECT overall AS place, author_login AS contributor, repo, total_prs,
       round_even(merge_rate * 100 * 10, 0) / 10 AS merge_rate_pct,
       round_even(avg_cycle_time_hours * 10, 0) / 10 AS avg_cycle_time_hours
FROM ranked_contributors
WHERE overall <= 20
