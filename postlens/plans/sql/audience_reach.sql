SELECT channel, subject, day, count(*) AS n_posts, count(followers_count) AS n_known,
       coalesce(sum(followers_count), 0)::BIGINT AS total_reach,
       coalesce(sum(followers_count) FILTER (label = 'positive'), 0)::BIGINT AS positive_reach,
       coalesce(sum(followers_count) FILTER (label = 'negative'), 0)::BIGINT AS negative_reach,
       sum(polarity * followers_count) / nullif(sum(followers_count), 0) AS weighted_net
FROM (SELECT * FROM ${scored_posts} WHERE full_text IS NOT NULL) p
ASOF LEFT JOIN (SELECT * FROM account_snapshots WHERE followers_count IS NOT NULL) s
  ON p.author_id = s.author_id AND p.created_at >= s.fetched_at
GROUP BY ALL
