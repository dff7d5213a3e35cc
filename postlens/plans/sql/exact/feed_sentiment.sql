SELECT channel, subject, count(*) AS n_posts, least(count(*), 1000) AS n_sampled, avg(polarity) AS net_sentiment
FROM ${scored_posts}
WHERE full_text IS NOT NULL
GROUP BY ALL
