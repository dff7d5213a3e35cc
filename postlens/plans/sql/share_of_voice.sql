SELECT *,
       n_posts / sum(n_posts) OVER (PARTITION BY day) AS post_share,
       engagement / nullif(sum(engagement) OVER (PARTITION BY day), 0) AS engagement_share,
       rank() OVER (PARTITION BY day ORDER BY n_posts DESC)::INTEGER AS voice_rank
FROM (
    SELECT created_at::DATE AS day, subject, count(*) AS n_posts, sum(engagement)::BIGINT AS engagement
    FROM ${last_rows}
    WHERE channel = 'public'
    GROUP BY ALL
)
