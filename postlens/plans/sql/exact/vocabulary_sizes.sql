SELECT channel, subject, gram_length, count(*) AS n_grams, count(DISTINCT term) AS n_distinct
FROM ${post_terms}
JOIN stored_posts USING (row_id)
WHERE gram_length > 0
GROUP BY ALL
