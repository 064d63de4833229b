-- uses: stg_commits
WITH dated AS (
    SELECT repo, author_login, commit_date,
           date_trunc('month', min(commit_date) OVER (PARTITION BY repo, author_login))::DATE
               AS cohort_month
    FROM stg_commits
    WHERE author_login IS NOT NULL AND commit_date IS NOT NULL
), cohorts AS (
    SELECT repo, cohort_month, count(DISTINCT author_login) AS cohort_size FROM dated GROUP BY ALL
)
SELECT repo, cohort_month, date_diff('month', cohort_month, commit_date) AS months_since,
       cohort_size, count(DISTINCT author_login) AS active_contributors,
       active_contributors / cohort_size AS retention
FROM dated JOIN cohorts USING (repo, cohort_month)
GROUP BY repo, cohort_month, months_since, cohort_size
