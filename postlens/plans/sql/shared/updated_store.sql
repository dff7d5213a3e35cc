SELECT channel, subject, str_id, created_at, full_text, favorite_count, retweet_count, false AS is_new FROM stored_posts
UNION ALL
SELECT *, true FROM ${collected_batch} ANTI JOIN stored_posts USING (channel, subject, str_id)
