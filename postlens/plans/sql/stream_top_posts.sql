SELECT author_id, row_number() OVER (PARTITION BY author_id ORDER BY engagement DESC, id)::INTEGER AS post_rank,
       id, created_at, engagement
FROM (SELECT *, coalesce(favorite_count, 0) + coalesce(retweet_count, 0) AS engagement FROM ${latest_timeline_fetches})
WHERE is_retweet IS NOT TRUE
QUALIFY post_rank <= 3
