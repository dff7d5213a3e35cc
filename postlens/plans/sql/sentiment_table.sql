SELECT row_id, str_id, created_at, full_text AS text_full, favorite_count, retweet_count,
       clean_text AS text_pipe_clean, text_length, label AS sentiment_score
FROM ${analysed_posts}
