SELECT *
FROM ${matching_fetches}
JOIN (SELECT id, max(fetched_at) AS fetched_at, min(fetched_at) AS first_fetched_at FROM public_posts GROUP BY id)
USING (id, fetched_at)
