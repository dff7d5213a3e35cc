SELECT subject, created_at::DATE AS day, count(*) AS n_matches, greatest(count(*) - 10000, 0) AS n_over_limit,
       count(*) FILTER (first_fetched_at::DATE >= created_at::DATE + 2) AS n_late,
       count(channel) AS n_stored, count(channel) / count(*) AS stored_share
FROM ${search_matches}
LEFT JOIN (SELECT DISTINCT channel, subject, str_id FROM stored_posts WHERE channel = 'public') USING (subject, str_id)
GROUP BY ALL
