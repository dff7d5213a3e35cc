SELECT subject, str_id, created_at, full_text, favorite_count, retweet_count, ${clean_text} AS clean_text
FROM ${new_public_posts}
