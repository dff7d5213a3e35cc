WITH texts AS ${stored_texts}, counts AS (
    SELECT word, count(*) AS n_posts,
           count(*) FILTER (rated = 'positive') AS n_positive, count(*) FILTER (rated = 'negative') AS n_negative,
           (n_positive - n_negative) / (n_posts + 10) AS leaning
    FROM (SELECT DISTINCT row_id, word FROM ${numbered_words} ANTI JOIN lexicon USING (word))
    JOIN (SELECT row_id, annotations[1].result AS rated FROM post_labels WHERE NOT is_test) USING (row_id)
    WHERE rated IN ('positive', 'negative', 'neutral')
    GROUP BY word
)
SELECT IF(leaning > 0, 'positive', 'negative') AS label,
       row_number() OVER (PARTITION BY leaning > 0 ORDER BY abs(leaning) DESC, word)::INTEGER AS word_rank, *
FROM counts
WHERE leaning != 0
QUALIFY word_rank <= 25
