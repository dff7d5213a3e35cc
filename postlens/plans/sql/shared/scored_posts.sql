WITH texts AS ${stored_texts}
SELECT *, created_at::DATE AS day FROM ${scored_texts}
