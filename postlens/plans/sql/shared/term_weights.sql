SELECT row_id, term_id, term, tf,
       tf * ln(((SELECT count(full_text) FROM stored_posts) + 1) / (doc_count + 1)) AS weight
FROM (SELECT row_id, term, count(*)::INTEGER AS tf FROM ${post_terms} GROUP BY ALL)
JOIN ${vocabulary} USING (term)
