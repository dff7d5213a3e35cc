WITH texts AS ${stored_texts}
SELECT w.*,
       coalesce(t.tag, CASE WHEN lemma LIKE '%ing' THEN 'VBG'
                            WHEN lemma LIKE '%ed' THEN 'VBD'
                            WHEN lemma LIKE '%ly' THEN 'RB'
                            ELSE 'NN' END) AS tag
FROM ${lemmatized_words} w
LEFT JOIN word_tags t ON t.word = w.lemma
