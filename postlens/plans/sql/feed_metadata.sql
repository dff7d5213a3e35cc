SELECT channel, subject, count(*) AS n_rows, count(DISTINCT str_id) AS n_posts, count(DISTINCT author_id) AS n_authors,
       count(DISTINCT created_at::DATE) AS n_days, min(created_at) AS first_at, max(created_at) AS last_at,
       sum(coalesce(favorite_count, 0))::BIGINT AS favorites, sum(coalesce(retweet_count, 0))::BIGINT AS retweets
FROM stored_posts
GROUP BY ALL
