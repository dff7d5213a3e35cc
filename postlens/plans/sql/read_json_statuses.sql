WITH records AS (
    SELECT record_id, IF(json_valid(body), body, NULL) AS doc FROM landed_records WHERE ends_with(file_name, '.jsonl')
), typed AS (
    SELECT *,
           'id_' || try_cast(regexp_extract(json_extract(doc, '$.id'), '^-?\d+$') AS BIGINT) AS str_id,
           try_strptime(
               (doc ->> '$.created_at')
                   .regexp_extract('^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$', 1),
               '%Y-%m-%dT%H:%M:%S') AS created_at,
           doc ->> '$.full_text' AS full_text,
           try_cast(regexp_extract(json_extract(doc, '$.favorite_count'), '^-?\d+$') AS BIGINT) AS favorite_count,
           try_cast(regexp_extract(json_extract(doc, '$.retweet_count'), '^-?\d+$') AS BIGINT) AS retweet_count,
           IF(json_type(doc, '$.user.screen_name') = 'VARCHAR', doc ->> '$.user.screen_name', NULL) AS screen_name,
           (doc ->> '$.retweeted_status') IS NOT NULL AS is_retweet
    FROM records
), accepted AS (
    SELECT * EXCLUDE (doc)
    FROM typed
    WHERE str_id IS NOT NULL
      AND year(created_at) > 0
      AND (full_text IS NULL OR json_type(doc, '$.full_text') = 'VARCHAR')
      AND ((doc ->> '$.favorite_count') IS NULL) = (favorite_count IS NULL)
      AND ((doc ->> '$.retweet_count') IS NULL) = (retweet_count IS NULL)
)
SELECT record_id, IF(str_id IS NULL, 'rejected', 'ok') AS status, accepted.* EXCLUDE (record_id)
FROM records
LEFT JOIN accepted USING (record_id)
