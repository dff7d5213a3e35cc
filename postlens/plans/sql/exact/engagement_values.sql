SELECT channel, subject, list(coalesce(favorite_count, 0) + coalesce(retweet_count, 0)) AS engagements
FROM stored_posts
GROUP BY ALL
