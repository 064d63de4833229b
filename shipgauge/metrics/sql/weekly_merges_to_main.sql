-- uses: typed_pull_updates
SELECT repo, merged_at::DATE - dayofweek(merged_at)::INTEGER AS week_start,
       count(*) FILTER (base_ref = default_branch) AS merges_to_main,
       count(*) - merges_to_main AS other_merges,
       count(DISTINCT merged_at::DATE) FILTER (base_ref = default_branch) AS deploy_days
FROM typed_pull_updates JOIN tracked_repos USING (repo)
WHERE recency = 1 AND merged_at IS NOT NULL
GROUP BY repo, week_start
