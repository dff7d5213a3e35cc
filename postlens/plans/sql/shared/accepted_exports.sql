WITH split AS (
    SELECT record_id, file_name,
           regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^",]*)', 1)
               .list_transform(lambda f: nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM landed_records
    WHERE ends_with(file_name, '.csv') AND regexp_full_match(',' || body, '(,("([^"]|"")*"|[^",\r\n]*)){6}')
), typed AS (
    SELECT *,
           IF(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS INTEGER), NULL) AS row_index,
           f[2] AS str_id,
           try_strptime(f[3], '%m/%d/%Y %H:%M') AS created_at,
           f[4] AS full_text,
           IF(regexp_full_match(f[5], '[+-]?\d+'), try_cast(f[5] AS BIGINT), NULL) AS favorite_count,
           IF(regexp_full_match(f[6], '[+-]?\d+'), try_cast(f[6] AS BIGINT), NULL) AS retweet_count
    FROM split
)
SELECT * EXCLUDE (f)
FROM typed
WHERE row_index IS NOT NULL
  AND regexp_full_match(str_id, 'id_\d+')
  AND regexp_full_match(f[3], '\d\d?/\d\d?/\d{4} \d\d?:\d\d') AND year(created_at) > 0
  AND (f[5] IS NULL) = (favorite_count IS NULL)
  AND (f[6] IS NULL) = (retweet_count IS NULL)
