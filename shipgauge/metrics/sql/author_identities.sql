WITH RECURSIVE signatures AS (
    SELECT repo, author_login, author_name, count(*) AS commit_rows,
           nullif(translate(trim(author_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS name_key
    FROM raw_commits
    WHERE sha IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT DISTINCT repo, name_key, author_login
    FROM signatures
    WHERE name_key IS NOT NULL AND author_login IS NOT NULL
    QUALIFY count(DISTINCT author_login) OVER (PARTITION BY repo, name_key) <= 2
), reached(login, other) AS (
    SELECT author_login, author_login FROM signatures WHERE author_login IS NOT NULL
    UNION
    SELECT login, there.author_login
    FROM reached
    JOIN links AS here ON here.author_login = other
    JOIN links AS there USING (repo, name_key)
), people AS (
    SELECT login AS author_login, min(other) AS by_login FROM reached GROUP BY login
), named AS (
    SELECT repo, name_key, min(by_login) AS by_name
    FROM links JOIN people USING (author_login)
    GROUP BY ALL
)
SELECT repo, author_login, author_name, commit_rows, coalesce(by_login, by_name) AS person_login
FROM signatures LEFT JOIN people USING (author_login) LEFT JOIN named USING (repo, name_key)
