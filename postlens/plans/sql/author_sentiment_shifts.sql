WITH stances AS (
    SELECT author_id, subject, day,
           CASE WHEN sum(polarity) > 0 THEN 'for' WHEN sum(polarity) < 0 THEN 'against' ELSE 'even' END AS stance
    FROM ${scored_posts}
    WHERE channel = 'public' AND author_id IS NOT NULL AND full_text IS NOT NULL
    GROUP BY ALL
)
SELECT a.subject, a.day, coalesce(b.stance, 'new') AS previous_stance, a.stance, count(*) AS n_authors
FROM stances a
ASOF LEFT JOIN stances b ON a.author_id = b.author_id AND a.subject = b.subject AND a.day > b.day
GROUP BY ALL
