SELECT *,
       regexp_extract_all(full_text, '[^\t-\r\x1c-\x20\x85\p{Z}]+')
           .list_transform(lambda piece: regexp_replace(lower(piece), '\P{L}', '', 'g'))
           .list_filter(lambda piece: piece != '' AND NOT list_contains(stops, piece)) AS kept
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM stored_posts)
