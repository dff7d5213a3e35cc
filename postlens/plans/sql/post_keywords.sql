WITH heaviest AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY weight DESC, term_id) AS place
    FROM ${term_weights}
    QUALIFY place <= 5
)
SELECT row_id, string_agg(term_id, ' ' ORDER BY place) AS term_ids, string_agg(term, ' ' ORDER BY place) AS keywords,
       max(weight) AS top_weight
FROM stored_posts
LEFT JOIN heaviest USING (row_id)
GROUP BY ALL
