-- uses: typed_issues
SELECT issue_number, * EXCLUDE (issue_number, extracted_at, known_hours, time_texts)
FROM typed_issues
WHERE issue_number IS NOT NULL
