WITH RECURSIVE owners AS (
    SELECT lower(screen_name) AS handle, last(author_id ORDER BY fetched_at, author_id) AS target
    FROM account_snapshots
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT DISTINCT author_id AS source, target
    FROM (SELECT *, unnest(regexp_extract_all(full_text, '@([A-Za-z][A-Za-z0-9_-]+)', 1)) AS named FROM stored_posts)
    JOIN owners ON handle = lower(named)
    WHERE author_id != target
), accounts AS MATERIALIZED (
    SELECT author_id,
           (SELECT count(*) FROM links WHERE target = author_id) AS n_in,
           (SELECT count(*) FROM links WHERE source = author_id) AS n_out,
           count(*) OVER () AS n
    FROM (SELECT source AS author_id FROM links UNION SELECT target FROM links)
), steps AS (
    SELECT 0 AS step, *, 1 / n AS influence FROM accounts
    UNION ALL
    SELECT step + 1, author_id, n_in, n_out, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(IF(n_out = 0, influence, 0)) OVER () / n)
    FROM steps
    LEFT JOIN (
        SELECT target, sum(influence / n_out) AS received FROM links JOIN steps ON source = author_id GROUP BY ALL
    ) ON target = author_id
    WHERE step < 20
)
SELECT author_id, n_in, n_out, influence FROM steps WHERE step = 20
