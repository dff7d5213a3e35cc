WITH texts AS ${stored_texts},
written AS ${numbered_words},
listed AS (
    SELECT form AS word FROM lemmas UNION SELECT lemma FROM lemmas UNION SELECT word FROM word_tags
    UNION SELECT word FROM lexicon UNION SELECT word FROM stop_words
),
counts AS (SELECT word, count(*) AS n, regexp_extract_all(word, '.') AS letters FROM written GROUP BY word),
doubtful AS (
    SELECT word, n, letters.list_filter(lambda c, i: i < 3 OR c != letters[i - 1] OR c != letters[i - 2]) AS form
    FROM counts ANTI JOIN listed USING (word)
    WHERE len(letters) >= 4
),
neighbours AS (
    SELECT d.word, first(c.word ORDER BY c.n DESC, c.word) AS neighbour
    FROM doubtful d, (FROM counts SEMI JOIN listed USING (word)) c
    WHERE c.n >= 10 * d.n AND abs(len(form) - len(letters)) <= 1 AND list_bool_or([
        form[:i - 1] || form[i + 1:] IN (letters, letters[:i - 1] || letters[i + 1:])
            OR form = letters[:i - 1] || letters[i + 1:]
            OR form[:i - 1] || list_reverse(form[i:i + 1]) || form[i + 2:] = letters
        FOR i IN range(1, len(form) + 2)])
    GROUP BY d.word
),
corrections AS (
    SELECT d.word, coalesce(listed.word, neighbour) AS correction
    FROM doubtful d LEFT JOIN neighbours USING (word) LEFT JOIN listed ON listed.word = array_to_string(form, '')
),
versions AS (
    SELECT row_id, word_index, false AS mended, word, false AS changed FROM written
    UNION ALL
    SELECT row_id, word_index, true, coalesce(correction, word), correction IS NOT NULL
    FROM written LEFT JOIN corrections USING (word)
),
weighed AS (
    SELECT *, weight * if(lag(word, 1, '') OVER post IN ('not', 'no', 'never'), -1, 1) AS contribution
    FROM versions LEFT JOIN lexicon USING (word)
    WINDOW post AS (PARTITION BY row_id, mended ORDER BY word_index)
),
totals AS (
    SELECT row_id, string_agg(word, ' ' ORDER BY word_index) FILTER (mended) AS joined, count_if(changed) AS n,
           sum(contribution) FILTER (NOT mended) AS old_score, sum(contribution) FILTER (mended) AS new_score
    FROM weighed GROUP BY row_id
),
results AS (
    SELECT row_id, coalesce(joined, '') AS corrected_text, coalesce(n, 0)::INTEGER AS n_corrected,
           ['negative', 'neutral', 'positive'][sign(coalesce(old_score, 0)) + 2] AS old_label,
           ['negative', 'neutral', 'positive'][sign(coalesce(new_score, 0)) + 2] AS new_label
    FROM stored_posts LEFT JOIN totals USING (row_id)
    WHERE full_text IS NOT NULL
)
SELECT row_id, corrected_text, n_corrected, old_label, new_label FROM stored_posts LEFT JOIN results USING (row_id)
