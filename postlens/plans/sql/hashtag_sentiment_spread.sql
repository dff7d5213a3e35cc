WITH RECURSIVE steps AS (
    SELECT 1 AS step, row_id, polarity, (polarity + 1) / 2 AS value,
           unnest(list_distinct(regexp_extract_all(lower(full_text), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM ${scored_posts}
    UNION ALL
    SELECT step + 1, row_id, polarity, IF(polarity = 0, avg(tag_value) OVER (PARTITION BY row_id), value), hashtag
    FROM (SELECT *, avg(value) OVER (PARTITION BY hashtag) AS tag_value FROM steps WHERE step < 10)
)
SELECT hashtag, count(*) AS n_posts, count(*) FILTER (polarity != 0) AS n_polar, avg(value) AS positivity
FROM steps
WHERE step = 10
GROUP BY ALL
