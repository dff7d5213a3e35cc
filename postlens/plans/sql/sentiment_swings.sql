WITH days AS (
    SELECT subject, day, count(*) AS n, count(*) FILTER (label = 'negative') AS negative
    FROM ${scored_posts}
    WHERE channel = 'public' AND full_text IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT a.subject, a.day, a.n AS n_day, sum(b.n)::BIGINT AS n_week, a.negative / a.n AS day_share,
           sum(b.negative) / sum(b.n) AS week_share, (a.negative + sum(b.negative)) / (a.n + sum(b.n)) AS p
    FROM days a
    JOIN days b ON a.subject = b.subject AND a.day - b.day BETWEEN 1 AND 7
    GROUP BY a.subject, a.day, a.n, a.negative
)
SELECT * EXCLUDE (p), (day_share - week_share) / nullif(sqrt(p * (1 - p) * (1 / n_day + 1 / n_week)), 0) AS z_score
FROM weeks
