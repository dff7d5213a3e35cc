WITH expected AS (
    SELECT *,
           unnest((SELECT generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)
                   FROM stored_posts))::DATE AS day
    FROM (SELECT unnest(['official', 'public']) AS channel, subject FROM candidates)
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY channel, subject ORDER BY day)::INTEGER AS gap
    FROM (SELECT * FROM expected EXCEPT SELECT channel, subject, created_at::DATE FROM stored_posts)
)
SELECT channel, subject, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days
FROM missing
GROUP BY channel, subject, gap
