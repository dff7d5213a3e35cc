WITH active AS (
    SELECT DISTINCT subject, author_id, date_trunc('week', created_at)::DATE AS week
    FROM stored_posts
    WHERE channel = 'public' AND author_id IS NOT NULL
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY subject, cohort_week) AS cohort_size
    FROM (SELECT subject, author_id, min(week) AS cohort_week FROM active GROUP BY ALL)
)
SELECT subject, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS n_active, cohort_size,
       count(*) / cohort_size AS retention
FROM active
JOIN cohorts USING (subject, author_id)
GROUP BY subject, cohort_week, weeks_later, cohort_size
