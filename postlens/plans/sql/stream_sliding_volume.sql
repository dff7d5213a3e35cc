SELECT subject, date_trunc('hour', created_at) - hours_back * INTERVAL 1 HOUR AS window_start,
       window_start + INTERVAL 6 HOUR AS window_end, count(*) AS n_posts,
       count(*) FILTER (label = 'positive') AS n_positive,
       count(*) FILTER (label = 'negative') AS n_negative,
       avg(polarity) AS net_sentiment
FROM (SELECT *, unnest(range(6)) AS hours_back FROM ${scored_posts} WHERE channel = 'public')
GROUP BY subject, window_start
