SELECT *, nullif(regexp_replace(lower(token), '\P{L}', '', 'g'), '') AS normalized
FROM (
    SELECT row_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_index, unnest(tokens) AS token
    FROM (SELECT row_id, regexp_extract_all(full_text, '[^\t-\r\x1c-\x20\x85\p{Z}]+') AS tokens FROM stored_posts)
)
