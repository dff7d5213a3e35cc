SELECT channel, subject,
       row_number() OVER (PARTITION BY channel, subject ORDER BY p.created_at DESC, row_id DESC) - 1 AS row_index,
       nullif(str_id, '') AS str_id, date_trunc('minute', p.created_at) AS created_at,
       nullif(full_text, '') AS full_text, favorite_count, retweet_count
FROM stored_posts p
