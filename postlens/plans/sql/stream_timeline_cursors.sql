SELECT author_id, max(id) AS since_id, last(created_at ORDER BY id, fetched_at) AS newest_at,
       count(DISTINCT id) AS n_posts, count(*) AS n_fetches, max(fetched_at) AS last_fetched_at
FROM timeline_posts
WHERE is_retweet IS NOT TRUE
GROUP BY ALL
