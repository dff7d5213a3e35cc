SELECT DISTINCT subject, id, 'id_' || id AS str_id, posted_at AS created_at, text AS full_text,
       favorites AS favorite_count, retweets AS retweet_count, fetched_at
FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS held FROM public_posts WHERE lang = 'en')
JOIN (SELECT subject, regexp_extract_all(lower(phrase), '[\p{L}\p{N}_]+') AS wanted FROM candidates)
  ON len(wanted) > 0 AND list_has_all(held, wanted)
