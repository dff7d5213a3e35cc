SELECT channel, subject,
       row_number() OVER (PARTITION BY channel, subject ORDER BY abs(total) DESC, word)::INTEGER AS word_rank,
       word, n_hits, n_negated, total::BIGINT AS contribution
FROM (
    WITH texts AS ${stored_texts}
    SELECT channel, subject, word, count(*) AS n_hits, count(*) FILTER (negated) AS n_negated,
           sum(contribution) AS total
    FROM ${hits}
    JOIN stored_posts USING (row_id)
    GROUP BY ALL
)
QUALIFY word_rank <= 20
