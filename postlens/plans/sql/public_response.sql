SELECT o.row_id, o.subject, o.created_at,
       count(polarity) FILTER (p.created_at < o.created_at) AS n_before,
       count(polarity) FILTER (p.created_at >= o.created_at) AS n_after,
       avg(polarity) FILTER (p.created_at < o.created_at) AS net_before,
       avg(polarity) FILTER (p.created_at >= o.created_at) AS net_after
FROM (SELECT * FROM stored_posts WHERE channel = 'official') o
LEFT JOIN (SELECT * FROM ${scored_posts} WHERE channel = 'public') p
       ON p.subject = o.subject
      AND p.created_at >= o.created_at - INTERVAL 1 HOUR
      AND p.created_at < o.created_at + INTERVAL 1 HOUR
GROUP BY ALL
