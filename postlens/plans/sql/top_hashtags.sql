WITH uses AS (
    SELECT channel, subject, date_trunc('week', day)::DATE AS week, polarity,
           unnest(list_distinct(regexp_extract_all(lower(full_text), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM ${scored_posts}
)
SELECT channel, subject, week,
       row_number() OVER (PARTITION BY channel, subject, week ORDER BY count(*) DESC, hashtag)::INTEGER AS tag_rank,
       hashtag, count(*) AS n_posts, avg(polarity) AS net_sentiment
FROM uses
GROUP BY channel, subject, week, hashtag
QUALIFY tag_rank <= 10
