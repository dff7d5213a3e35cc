-- One row for each word of each row of a relation named texts.
SELECT row_id, generate_subscripts(words, 1) - 1 AS word_index, unnest(words) AS word
FROM (SELECT row_id, ${words} AS words FROM texts)
