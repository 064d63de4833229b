-- uses: typed_pull_requests
SELECT pr_number, * EXCLUDE (pr_number, extracted_at, known_hours, time_texts)
FROM typed_pull_requests
WHERE pr_number IS NOT NULL
