SELECT author_id, screen_name, name, description, statuses_count, friends_count, followers_count, fetched_at,
       min(fetched_at) OVER account AS first_seen, max(followers_count) OVER account AS peak_followers
FROM (SELECT DISTINCT * FROM account_snapshots)
WINDOW account AS (PARTITION BY author_id)
QUALIFY fetched_at = max(fetched_at) OVER account
