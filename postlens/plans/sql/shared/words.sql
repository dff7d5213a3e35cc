-- The words of clean_text.
string_split(clean_text, ' ')
    .list_transform(lambda piece: regexp_replace(piece, '\P{L}', '', 'g'))
    .list_filter(lambda piece: piece != '')
