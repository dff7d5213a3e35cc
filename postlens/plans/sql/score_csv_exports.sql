WITH texts AS (SELECT *, record_id AS row_id, ${clean_text} AS clean_text FROM ${accepted_exports})
SELECT record_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_index, record_id) AS row_order,
       str_id, created_at, full_text AS text_full, favorite_count, retweet_count,
       clean_text AS text_pipe_clean, text_length, label AS sentiment_score
FROM ${analysed_texts}
