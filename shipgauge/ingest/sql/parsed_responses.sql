-- Every response, with the elements of its body if it has status 200 and is a valid JSON array.
SELECT *,
       CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
       END AS records,
       coalesce(response_id = max(response_id) FILTER (http_status = 200)
                              OVER (PARTITION BY repo, feed, page_no), false) AS is_answer
FROM api_pages
