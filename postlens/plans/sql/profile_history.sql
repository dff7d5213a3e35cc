WITH marked AS (
    SELECT *,
           screen_name IS DISTINCT FROM lag(screen_name) OVER account
               OR name IS DISTINCT FROM lag(name) OVER account
               OR description IS DISTINCT FROM lag(description) OVER account AS changed
    FROM (SELECT DISTINCT * FROM account_snapshots)
    WINDOW account AS (PARTITION BY author_id ORDER BY fetched_at)
), versions AS (
    SELECT author_id, version, screen_name, name, description, min(fetched_at) AS valid_from, count(*) AS n_snapshots
    FROM (
        SELECT *, sum(changed::INTEGER) OVER (PARTITION BY author_id ORDER BY fetched_at)::INTEGER AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (n_snapshots), lead(valid_from) OVER (PARTITION BY author_id ORDER BY version) AS valid_to, n_snapshots
FROM versions
