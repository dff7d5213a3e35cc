SELECT handle, subject, 'id_' || id AS str_id, p.*
FROM ${latest_timeline_fetches} p
JOIN tracked_accounts ON lower(handle) = lower(screen_name)
WHERE is_retweet IS NOT TRUE AND (since_id IS NULL OR id > since_id)
