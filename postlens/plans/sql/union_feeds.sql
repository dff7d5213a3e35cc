SELECT 'official' AS channel, 'id_' || id AS str_id, author_id, created_at, full_text, favorite_count, retweet_count,
       fetched_at
FROM timeline_posts
UNION ALL
SELECT 'public', 'id_' || id, author_id, posted_at, text, favorites, retweets, fetched_at FROM public_posts
