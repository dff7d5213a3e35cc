-- full_text without retweet markers, mentions and links.
full_text
    .regexp_replace('RT[\t-\r\x1c-\x20\x85\p{Z}]@[A-Za-z][A-Za-z0-9_-]+', '', 'g')
    .regexp_replace('@[A-Za-z][A-Za-z0-9_-]+', '', 'g')
    .regexp_replace('http[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g')
    .regexp_replace('bit[^\n]ly/[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g')
