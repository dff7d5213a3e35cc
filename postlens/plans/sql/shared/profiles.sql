SELECT handle, subject, name AS official_name, screen_name AS user_name, statuses_count AS posts_by_now,
       friends_count AS friends, followers_count AS followers, description AS status
FROM tracked_accounts
LEFT JOIN account_snapshots ON lower(handle) = lower(screen_name)
QUALIFY row_number() OVER (PARTITION BY handle ORDER BY fetched_at DESC, author_id DESC) = 1
