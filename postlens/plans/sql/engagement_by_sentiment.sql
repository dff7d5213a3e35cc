SELECT *, total_engagement / nullif(sum(total_engagement) OVER (PARTITION BY channel, subject), 0) AS engagement_share
FROM (
    SELECT channel, subject, label, count(*) AS n_posts, sum(engagement)::BIGINT AS total_engagement,
           avg(engagement) AS mean_engagement, median(engagement) AS median_engagement
    FROM ${last_rows}
    JOIN (SELECT row_id, label FROM ${scored_posts}) USING (row_id)
    WHERE full_text IS NOT NULL
    GROUP BY ALL
)
