WITH days AS (SELECT * FROM ${feed_days} WHERE net_sentiment IS NOT NULL)
SELECT subject, (p.day - o.day)::INTEGER AS lag_days, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND count(DISTINCT o.net_sentiment) > 1 AND count(DISTINCT p.net_sentiment) > 1
            THEN corr(o.net_sentiment, p.net_sentiment) END AS correlation
FROM days o
JOIN days p USING (subject)
WHERE o.channel = 'official' AND p.channel = 'public' AND p.day - o.day BETWEEN 0 AND 3
GROUP BY ALL
