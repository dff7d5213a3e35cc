WITH days AS (
    SELECT handle, subject, fetched_at::DATE AS day, followers_count AS followers
    FROM tracked_accounts
    JOIN account_snapshots ON lower(handle) = lower(screen_name)
    WHERE followers_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY handle, fetched_at::DATE ORDER BY fetched_at DESC, author_id DESC) = 1
)
SELECT a.*, (a.day - b.day)::INTEGER AS days_since, a.followers - b.followers AS change,
       (a.followers - b.followers) / nullif(b.followers, 0) AS growth
FROM days a
ASOF LEFT JOIN days b ON a.handle = b.handle AND a.day > b.day
