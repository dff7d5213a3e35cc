WITH counts AS (
    SELECT subject, day, term, count(*) AS n_day FROM ${held_unigrams} WHERE channel = 'public' GROUP BY ALL
), surges AS (
    SELECT a.*, coalesce(sum(b.n_day), 0)::BIGINT AS n_week, 7 * a.n_day / (n_week + 7) AS surge
    FROM counts a
    LEFT JOIN counts b ON a.subject = b.subject AND a.term = b.term AND b.day < a.day AND b.day >= a.day - 7
    GROUP BY a.subject, a.day, a.term, a.n_day
)
SELECT subject, day,
       row_number() OVER (PARTITION BY subject, day ORDER BY surge DESC, n_day DESC, term)::INTEGER AS term_rank,
       term, n_day, n_week, surge
FROM surges
QUALIFY term_rank <= 10
