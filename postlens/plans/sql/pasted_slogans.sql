WITH slogans AS (
    SELECT subject, array_to_string(${words}, ' ') AS slogan, count(DISTINCT author_id) AS n_authors,
           count(*) AS n_posts, min(created_at) AS first_at, max(created_at) AS last_at
    FROM ${stored_texts}
    WHERE channel = 'public' AND author_id IS NOT NULL
    GROUP BY ALL
)
SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY n_authors DESC, slogan)::INTEGER AS slogan_rank,
       * EXCLUDE (subject)
FROM slogans
WHERE slogan != '' AND n_authors > 1
QUALIFY slogan_rank <= 10
