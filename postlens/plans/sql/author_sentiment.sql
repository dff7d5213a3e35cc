SELECT *, n_posts / sum(n_posts) OVER (PARTITION BY author_id) AS attention_share
FROM (
    SELECT author_id, subject, count(*) AS n_posts, count(*) FILTER (label = 'positive') AS n_positive,
           count(*) FILTER (label = 'negative') AS n_negative, count(DISTINCT day) AS n_days,
           avg(polarity) AS net_sentiment, first(label ORDER BY created_at, row_id) AS first_label,
           last(label ORDER BY created_at, row_id) AS last_label
    FROM ${scored_posts}
    WHERE channel = 'public' AND author_id IS NOT NULL AND full_text IS NOT NULL
    GROUP BY ALL
)
