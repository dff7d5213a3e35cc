WITH counts AS (
    SELECT *, (sum(n_own) OVER (PARTITION BY channel, term) - n_own)::BIGINT AS n_others
    FROM (SELECT channel, subject, term, count(*) AS n_own FROM ${held_unigrams} GROUP BY ALL)
), sizes AS (
    SELECT *, sum(own_rows) OVER (PARTITION BY channel) - own_rows AS other_rows
    FROM (SELECT channel, subject, count(full_text) AS own_rows FROM stored_posts GROUP BY ALL)
)
SELECT channel, subject, row_number() OVER feed::INTEGER AS term_rank, term, n_own, n_others,
       (n_own + 1) / (n_others + 1) * (other_rows + 1) / (own_rows + 1) AS lift
FROM counts
JOIN sizes USING (channel, subject)
WINDOW feed AS (PARTITION BY channel, subject ORDER BY (n_own + 1) / (n_others + 1) DESC, term)
QUALIFY term_rank <= 15
