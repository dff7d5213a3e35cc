SELECT row_id, word, negated, CASE WHEN negated THEN -weight ELSE weight END AS contribution
FROM (
    SELECT *, lag(word, 1, '') OVER (PARTITION BY row_id ORDER BY word_index) IN ('not', 'no', 'never') AS negated
    FROM ${numbered_words}
)
JOIN lexicon USING (word)
