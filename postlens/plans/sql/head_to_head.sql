WITH tones AS (
    SELECT author_id, subject, date_trunc('week', day)::DATE AS week, sum(polarity) AS balance, count(*) AS n
    FROM ${scored_posts}
    WHERE channel = 'public' AND author_id IS NOT NULL AND full_text IS NOT NULL
    GROUP BY ALL
), duels AS (
    SELECT week, a.subject AS subject_a, b.subject AS subject_b, count(*) AS n_authors,
           count(*) FILTER (a.balance * b.n > b.balance * a.n) AS n_for_a,
           count(*) FILTER (a.balance * b.n < b.balance * a.n) AS n_for_b,
           count(*) FILTER (a.balance * b.n = b.balance * a.n) AS n_even
    FROM tones a JOIN tones b USING (author_id, week)
    WHERE a.subject < b.subject
    GROUP BY ALL
)
SELECT *, (n_for_a - n_for_b) / n_authors AS lead_share,
       (n_for_a - n_for_b) / sqrt(nullif(n_for_a + n_for_b, 0)) AS z_score
FROM duels
