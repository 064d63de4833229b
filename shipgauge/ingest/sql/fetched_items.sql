-- The fields that fetched pull requests and issues share, and the hours to their merge or closing.
-- uses: fetched_records, time_patterns
WITH texts AS (
    SELECT *, record ->> 'created_at' AS began,
           record ->> (CASE WHEN feed = 'pulls' THEN 'merged_at' ELSE 'closed_at' END) AS ended
    FROM fetched_records
), instants AS (
    SELECT texts.* REPLACE (
           CASE WHEN regexp_full_match(began, valid) THEN
               timezone('UTC', try_cast(regexp_replace(began, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS began,
           CASE WHEN regexp_full_match(ended, valid) THEN
               timezone('UTC', try_cast(regexp_replace(ended, zoneless, '\0Z') AS TIMESTAMPTZ))
           END AS ended)
    FROM texts, time_patterns
)
SELECT repo, feed, record, extracted_at, (record ->> 'number')::BIGINT AS number,
       left(coalesce(record ->> 'title', ''), 300) AS title,
       record ->> 'state' AS state, record ->> '$.user.login' AS author_login,
       record ->> 'created_at' AS created_at, record ->> 'closed_at' AS closed_at,
       printf('%.2f', (epoch_us(ended) - epoch_us(began)) / 1e6 / 3600)::DOUBLE AS hours
FROM instants
