SELECT channel, subject, count(*) AS n_input, count(*) FILTER (full_text IS NULL) AS n_null_text,
       count(full_text) AS n_non_null, count(*) - count(DISTINCT str_id) AS n_repeats, count(*) AS n_output,
       count(label) AS n_labelled, count(*) FILTER (text_length = 0) AS n_no_content
FROM ${analysed_posts}
GROUP BY ALL
