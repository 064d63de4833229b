-- uses: typed_pull_requests
WITH figures AS (
    UNPIVOT (
        SELECT repo, avg(is_merged::INTEGER) AS merge_rate, avg(known_hours) AS cycle_time
        FROM typed_pull_requests WHERE pr_number IS NOT NULL GROUP BY repo HAVING count(*) >= 10
    ) ON merge_rate, cycle_time INTO NAME metric VALUE metric_value
), centred AS (
    SELECT metric, repo, metric_value,
           median(metric_value) OVER (PARTITION BY metric) AS median_value
    FROM figures
)
SELECT *, median(abs(metric_value - median_value)) OVER (PARTITION BY metric) AS median_deviation,
       CASE WHEN abs(metric_value - median_value) <= 3 * 1.4826 * median_deviation THEN 'normal'
            WHEN metric_value > median_value THEN 'high' ELSE 'low' END AS verdict
FROM centred
