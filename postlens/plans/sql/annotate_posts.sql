WITH lists AS (
    SELECT row_id,
           string_agg(term, ' ' ORDER BY word_index) FILTER (gram_length = 0) AS unigrams,
           string_agg(term, ' ' ORDER BY gram_length, word_index) FILTER (gram_length > 0) AS ngrams,
           string_agg(term, ' ' ORDER BY gram_length, word_index) AS terms,
           count(*) FILTER (gram_length = 0) AS text_length, count(*) AS n_terms
    FROM ${post_terms}
    GROUP BY ALL
), tags AS (
    SELECT row_id, string_agg(tag, ' ' ORDER BY word_index) AS pos FROM ${tagged_words} GROUP BY ALL
), with_text AS (
    SELECT row_id, coalesce(unigrams, '') AS unigrams, coalesce(ngrams, '') AS ngrams, coalesce(pos, '') AS pos,
           coalesce(terms, '') AS terms, coalesce(text_length, 0)::INTEGER AS text_length,
           coalesce(n_terms, 0)::INTEGER AS n_terms
    FROM stored_posts LEFT JOIN lists USING (row_id) LEFT JOIN tags USING (row_id)
    WHERE full_text IS NOT NULL
)
SELECT * FROM (SELECT row_id FROM stored_posts) LEFT JOIN with_text USING (row_id)
