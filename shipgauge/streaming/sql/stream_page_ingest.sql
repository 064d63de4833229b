-- uses: parsed_responses
WITH kept AS (
    SELECT repo, feed, if(feed IN ('commits', 'pulls', 'issues'), records, NULL) AS records
    FROM parsed_responses SEMI JOIN tracked_repos USING (repo)
), keyed AS (
    SELECT *, [json_extract_string(record, if(feed = 'commits', 'sha', 'number'))
               FOR record IN records IF json_type(record) = 'OBJECT'
                   AND NOT (feed = 'issues' AND json_exists(record, 'pull_request'))] AS item_keys
    FROM kept
)
SELECT repo, feed, count(*) AS responses, count(*) - count(records) AS rejected_responses,
       len(flatten(list(item_keys))) AS rows_written,
       len(list_distinct(flatten(list(item_keys)))) AS distinct_keys
FROM keyed
GROUP BY repo, feed
