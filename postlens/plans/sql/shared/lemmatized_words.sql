SELECT w.*, coalesce(l.lemma, w.word) AS lemma, coalesce(l.lemma, w.word) IN (SELECT word FROM stop_words) AS is_stop
FROM ${numbered_words} w
LEFT JOIN lemmas l ON l.form = w.word
