SELECT DISTINCT row_id, channel, subject, created_at::DATE AS day, lemma AS term
FROM ${tagged_words}
JOIN stored_posts USING (row_id)
WHERE NOT is_stop
