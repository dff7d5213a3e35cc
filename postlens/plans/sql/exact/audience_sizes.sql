WITH posts AS (
    SELECT *, created_at::DATE AS day FROM stored_posts WHERE channel = 'public' AND author_id IS NOT NULL
)
SELECT subject, 'day' AS period, day AS period_start, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors
FROM posts GROUP BY ALL
UNION ALL
SELECT subject, 'week', date_trunc('week', day)::DATE, count(*), count(DISTINCT author_id) FROM posts GROUP BY ALL
UNION ALL
SELECT subject, 'all', min(day), count(*), count(DISTINCT author_id) FROM posts GROUP BY ALL
