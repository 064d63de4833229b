-- uses: parsed_responses
WITH tries AS (
    SELECT *, min(page_no) FILTER (is_answer AND len(records) = 0)
                  OVER (PARTITION BY repo, feed) AS stop
    FROM parsed_responses
)
SELECT repo, feed, count(*) AS responses,
       count(*) FILTER (http_status = 403) AS rate_limited,
       count(*) FILTER (http_status IS NULL OR http_status NOT IN (200, 403)) AS failed,
       count(DISTINCT page_no) - count(*) FILTER (is_answer) AS unanswered_pages,
       count(*) FILTER (is_answer AND records IS NULL) AS unreadable_pages,
       min(stop)::BIGINT AS first_empty_page,
       ifnull(sum(len(records)) FILTER (is_answer AND (stop IS NULL OR page_no < stop)), 0)::BIGINT
           AS records_read,
       coalesce(sum(len(records)) FILTER (is_answer AND page_no > stop), 0)::BIGINT
           AS records_after_stop
FROM tries
GROUP BY repo, feed
