SELECT s.*, CASE WHEN clean_text IS NOT NULL THEN coalesce(n, 0)::INTEGER END AS text_length
FROM ${scored_texts} s
LEFT JOIN (SELECT row_id, count(*) AS n FROM ${lemmatized_words} WHERE NOT is_stop GROUP BY ALL) USING (row_id)
