SELECT r.record_id,
       CASE WHEN starts_with(body, ',str_id,') THEN 'header'
            WHEN a.record_id IS NOT NULL THEN 'ok'
            ELSE 'rejected' END AS status,
       row_index, str_id, created_at, full_text, favorite_count, retweet_count
FROM landed_records r
LEFT JOIN ${accepted_exports} a ON a.record_id = r.record_id
WHERE ends_with(r.file_name, '.csv')
