-- The last appended row of each post in each feed.
SELECT *, coalesce(favorite_count, 0) + coalesce(retweet_count, 0) AS engagement
FROM stored_posts
QUALIFY row_id = max(row_id) OVER (PARTITION BY channel, subject, str_id)
