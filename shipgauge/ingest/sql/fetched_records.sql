-- The objects that a fetch of the tracked repositories yields.
-- uses: parsed_responses
WITH elements AS (
    SELECT repo, feed, page_no, unnest(records) AS record,
           strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at
    FROM parsed_responses AS page
    WHERE is_answer AND repo IN (SELECT repo FROM tracked_repos) AND NOT EXISTS (
        FROM parsed_responses AS stop
        WHERE stop.repo = page.repo AND stop.feed = page.feed AND stop.page_no < page.page_no
          AND stop.is_answer AND len(stop.records) = 0)
)
SELECT * FROM elements WHERE json_type(record) = 'OBJECT'
