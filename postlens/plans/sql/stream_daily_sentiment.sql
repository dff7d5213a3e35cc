SELECT channel, subject, day, count(*) AS n_posts,
       count(*) FILTER (label = 'positive') AS n_positive,
       count(*) FILTER (label = 'negative') AS n_negative,
       count(*) FILTER (label = 'neutral') AS n_neutral,
       avg(polarity) AS net_sentiment
FROM (SELECT * FROM ${scored_posts} QUALIFY row_id = min(row_id) OVER (PARTITION BY channel, subject, str_id))
GROUP BY ALL
