WITH marked AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at) + INTERVAL 30 MINUTE AS paused
    FROM (SELECT DISTINCT author_id, id, posted_at FROM public_posts WHERE author_id IS NOT NULL)
)
SELECT author_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS n_posts
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY author_id ORDER BY posted_at) AS pauses FROM marked)
GROUP BY author_id, pauses
