SELECT channel, subject, count(*) AS n_collected, count(*) FILTER (is_new) AS n_new,
       min(created_at) FILTER (is_new) AS first_new_at, max(created_at) FILTER (is_new) AS last_new_at
FROM (
    SELECT *, (channel, subject, str_id) NOT IN (SELECT (channel, subject, str_id) FROM stored_posts) AS is_new
    FROM ${collected_batch}
)
GROUP BY ALL
