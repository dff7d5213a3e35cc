SELECT 'official' AS channel, subject, str_id, created_at, full_text, favorite_count, retweet_count
FROM ${new_official_posts}
UNION
SELECT 'public', subject, str_id, created_at, full_text, favorite_count, retweet_count
FROM ${new_public_posts}
