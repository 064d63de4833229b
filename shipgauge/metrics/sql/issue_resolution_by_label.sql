-- uses: typed_issues
SELECT repo, label, count(*) AS total_issues,
       round(avg(round(known_hours * 100))) / 100 AS avg_resolution_hours,
       count(*) FILTER (known_hours <= 48) AS issues_resolved_within_48h
FROM (SELECT *, unnest(list_distinct(string_split(labels, ', '))) AS label FROM typed_issues)
WHERE issue_number IS NOT NULL AND label <> ''
GROUP BY ALL
