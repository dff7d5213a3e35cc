WITH content AS (
    SELECT * FROM ${tagged_words} WHERE NOT is_stop
), counts AS (
    SELECT channel, subject, a.lemma || '_' || b.lemma AS phrase,
           count(DISTINCT a.row_id) AS n_posts, count(*) AS n_uses
    FROM content a
    JOIN content b ON a.row_id = b.row_id AND b.word_index = a.word_index + 1
    JOIN stored_posts p ON p.row_id = a.row_id
    WHERE a.tag IN ('JJ', 'NN') AND b.tag = 'NN'
    GROUP BY ALL
)
SELECT channel, subject, row_number() OVER feed::INTEGER AS phrase_rank, phrase, n_posts, n_uses
FROM counts
WINDOW feed AS (PARTITION BY channel, subject ORDER BY n_posts DESC, n_uses DESC, phrase)
QUALIFY phrase_rank <= 15
