SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_id, *
FROM (SELECT term, count(*) AS term_count, count(DISTINCT row_id) AS doc_count FROM ${post_terms} GROUP BY ALL)
QUALIFY term_id < 262144
