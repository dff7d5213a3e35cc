WITH corpus AS (
    SELECT row_id, subject, count(*) OVER (PARTITION BY subject) AS n_posts
    FROM stored_posts
    WHERE channel = 'official' AND full_text IS NOT NULL
)
SELECT subject, n_posts, term, count(*) * ln((n_posts + 1) / (count(DISTINCT row_id) + 1)) AS weight
FROM corpus
JOIN ${post_terms} USING (row_id)
GROUP BY subject, n_posts, term
