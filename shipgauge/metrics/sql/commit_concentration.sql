WITH people AS (
    SELECT repo, author_login, count(DISTINCT sha) AS shas
    FROM raw_commits
    WHERE sha IS NOT NULL AND NOT ends_with(author_login, '[bot]')
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(shas) OVER busiest AS so_far,
           sum(shas) OVER (PARTITION BY repo) AS total
    FROM people
    WINDOW busiest AS (PARTITION BY repo ORDER BY shas DESC, author_login)
)
SELECT repo, count(*) AS authors, sum(shas)::BIGINT AS total_commits,
       arg_min(author_login, place) AS top_author, max(shas) / total_commits AS top_share,
       min(place) FILTER (2 * so_far > total) AS bus_factor
FROM ranked
GROUP BY repo
