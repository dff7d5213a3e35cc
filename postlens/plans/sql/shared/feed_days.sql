SELECT subject, channel, day,
       count(*) AS n_posts,
       count(*) FILTER (label = 'positive') AS n_positive,
       count(*) FILTER (label = 'negative') AS n_negative,
       count(*) FILTER (label = 'neutral') AS n_neutral,
       sum(polarity) / count(polarity) AS net_sentiment
FROM ${scored_posts}
GROUP BY ALL
