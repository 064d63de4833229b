-- uses: imputed_features, open_features
WITH sides AS (
    SELECT true AS trains, * EXCLUDE (repo, pr_number, label) FROM imputed_features
    UNION ALL BY NAME
    SELECT false AS trains, * EXCLUDE (repo, pr_number) FROM open_features
), ranked AS (
    SELECT *, count(*) FILTER (trains) OVER whole AS n, count(*) FILTER (NOT trains) OVER whole AS m,
           abs(count(*) FILTER (trains) OVER so_far * m
               - count(*) FILTER (NOT trains) OVER so_far * n) AS gap
    FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (trains)) INTO NAME feature VALUE amount)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY amount)
), compared AS (
    SELECT feature, n AS train_rows, m AS open_rows,
           avg(amount) FILTER (trains) AS train_mean, avg(amount) FILTER (NOT trains) AS open_mean,
           (open_mean - train_mean) / CASE WHEN count(DISTINCT amount) FILTER (trains) > 1
               THEN stddev_pop(amount) FILTER (trains) ELSE 1 END AS mean_shift,
           max(gap) / nullif(n * m, 0) AS max_gap, 5 * max(gap) > n * m AS drifted
    FROM ranked
    GROUP BY feature, n, m
)
SELECT *, bool_or(drifted) OVER () AS retrain
FROM compared
WHERE (SELECT count(DISTINCT label) FROM imputed_features) = 2
