-- uses: parsed_responses
WITH objects AS (
    SELECT feed, record, count(*) OVER (PARTITION BY feed) AS feed_size
    FROM (SELECT feed, unnest(records) AS record FROM parsed_responses)
    WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT feed, feed_size, field.key AS field_name,
           CASE field.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
               ELSE lower(field.type) END AS kind
    FROM objects, json_each(record) AS field
)
SELECT feed, field_name,
       CASE WHEN count(kind) = 0 THEN 'null'
            WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('integer', 'float')) THEN 'float'
            ELSE 'mixed' END AS inferred_type,
       count(kind) AS with_value, count(*) - count(kind) AS with_null,
       min(feed_size) - count(*) AS without_key
FROM fields
GROUP BY feed, field_name
