-- full_text after all cleaning steps.
lower(trim(${unlinked_text}, '[link]'))
    .regexp_replace('#([^\t-\r\x1c-\x20\x85\p{Z}]+)', '\1', 'g')
    .regexp_replace('[!"$%&''()*+,\-./:;<=>?@\[\]^_`{|}~•â]+', ' ', 'g')
    .regexp_replace('[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')
    .regexp_replace('[0-9]+', '', 'g')
