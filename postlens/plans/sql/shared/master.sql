SELECT row_id, channel, subject, str_id, created_at, full_text,
       coalesce(favorite_count, 0) + coalesce(retweet_count, 0) AS engagement, text_length, label AS sentiment_score,
       count(*) OVER feed_day AS day_posts, avg(polarity) OVER feed_day AS day_net_sentiment
FROM ${analysed_posts}
WINDOW feed_day AS (PARTITION BY channel, subject, created_at::DATE)
