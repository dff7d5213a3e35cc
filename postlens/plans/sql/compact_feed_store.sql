SELECT channel, subject, str_id, created_at, full_text, favorite_count, retweet_count, row_id,
       min(row_id) OVER post AS first_row_id, count(*) OVER post AS n_copies
FROM stored_posts
WINDOW post AS (PARTITION BY channel, subject, str_id)
QUALIFY row_id = max(row_id) OVER post
