SELECT row_id, IF(full_text IS NULL, NULL, count(full_text) OVER (ORDER BY row_id)) AS row_number, label
FROM ${scored_posts}
