WITH audiences AS (
    SELECT subject, list(DISTINCT author_id) AS authors
    FROM stored_posts
    WHERE channel = 'public' AND author_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.subject AS subject_a, b.subject AS subject_b, len(a.authors) AS n_a, len(b.authors) AS n_b,
       len(list_intersect(a.authors, b.authors)) AS n_both, n_both / (n_a + n_b - n_both) AS jaccard
FROM audiences a
JOIN audiences b ON a.subject < b.subject
