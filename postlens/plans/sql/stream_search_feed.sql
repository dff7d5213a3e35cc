SELECT subject, str_id, created_at, ${clean_text} AS clean_text, favorite_count, retweet_count,
       min(fetched_at) OVER post AS first_seen, fetched_at AS last_seen
FROM ${matching_fetches}
WINDOW post AS (PARTITION BY subject, id)
QUALIFY fetched_at = max(fetched_at) OVER post
