WITH repaired AS (
    SELECT row_id,
           lower(regexp_replace(regexp_replace(${unlinked_text}, '^\[link\]', ''), '\[link\]$', ''))
               .regexp_replace('#([^\t-\r\x1c-\x20\x85\p{Z}]+)', '\1', 'g')
               .regexp_replace('[!"$%&''()*+,\-./:;<=>?@\[\]^_`{|}~•â]+', ' ', 'g')
               .regexp_replace('[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')
               .regexp_replace('[0-9]+', '', 'g') AS clean_text
    FROM stored_posts
)
SELECT row_id, a.clean_text AS old_text, b.clean_text AS new_text, a.label AS old_label, b.label AS new_label
FROM ${scored_posts} a
JOIN (WITH texts AS (SELECT * FROM repaired) SELECT * FROM ${scored_texts}) b USING (row_id)
WHERE a.clean_text != b.clean_text
