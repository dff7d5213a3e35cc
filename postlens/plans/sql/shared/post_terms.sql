-- Every term of every post. Unigrams have length 0, which puts them before the phrases.
WITH runs AS (
    SELECT *, lead(lemma, 1) OVER post AS second, lead(lemma, 2) OVER post AS third
    FROM ${tagged_words}
    WINDOW post AS (PARTITION BY row_id ORDER BY word_index)
)
SELECT row_id, 0 AS gram_length, word_index, lemma AS term FROM runs WHERE NOT is_stop
UNION ALL SELECT row_id, 1, word_index, lemma FROM runs
UNION ALL SELECT row_id, 2, word_index, lemma || '_' || second FROM runs WHERE second IS NOT NULL
UNION ALL SELECT row_id, 3, word_index, lemma || '_' || second || '_' || third FROM runs WHERE third IS NOT NULL
