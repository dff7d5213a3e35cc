WITH official AS (
    SELECT * FROM stored_posts WHERE channel = 'official'
), unigrams AS (
    SELECT subject, unnest(kept) AS word FROM ${light_unigrams} WHERE channel = 'official'
), feed_sizes AS (
    SELECT channel, subject, count(DISTINCT str_id) AS n_posts FROM stored_posts GROUP BY ALL
)
SELECT 'candidate_posts' AS sheet, subject, count(*) AS n_rows FROM official GROUP BY ALL
UNION ALL SELECT 'candidate_days', subject, count(DISTINCT created_at::DATE) FROM official GROUP BY ALL
UNION ALL SELECT 'topics', subject, 3 * least(count(DISTINCT word), 15) FROM unigrams GROUP BY ALL
UNION ALL SELECT 'public_days', subject, count(DISTINCT created_at::DATE)
          FROM stored_posts WHERE channel = 'public' GROUP BY ALL
UNION ALL SELECT 'audiences', subject, count(*) FROM tracked_accounts GROUP BY ALL
UNION ALL SELECT 'metadata', subject, count(*) FROM feed_sizes GROUP BY ALL
UNION ALL SELECT 'top_three', subject, sum(least(n_posts, 3))::BIGINT FROM feed_sizes GROUP BY ALL
