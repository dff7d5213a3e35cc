-- Drop every character, other than a line feed, that equals the two before it.
WITH characters AS (
    SELECT row_id, generate_subscripts(chars, 1) AS place, unnest(chars) AS c
    FROM (SELECT row_id, regexp_extract_all(full_text, '(?s).') AS chars FROM stored_posts)
), kept AS (
    SELECT * FROM characters
    WINDOW post AS (PARTITION BY row_id ORDER BY place)
    QUALIFY c = chr(10) OR c != lag(c, 1, '') OVER post OR c != lag(c, 2, '') OVER post
)
SELECT row_id, coalesce(joined, full_text) AS squeezed, (length(full_text) - length(squeezed))::INTEGER AS n_removed
FROM stored_posts
LEFT JOIN (SELECT row_id, string_agg(c, '' ORDER BY place) AS joined FROM kept GROUP BY ALL) USING (row_id)
