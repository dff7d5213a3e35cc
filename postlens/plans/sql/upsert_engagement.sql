SELECT channel, subject, str_id,
       coalesce(s.created_at, b.created_at) AS created_at,
       coalesce(b.favorite_count, s.favorite_count) AS favorite_count,
       coalesce(b.retweet_count, s.retweet_count) AS retweet_count,
       CASE WHEN s.row_id IS NULL THEN 'inserted'
            WHEN coalesce(b.favorite_count, s.favorite_count) IS DISTINCT FROM s.favorite_count
              OR coalesce(b.retweet_count, s.retweet_count) IS DISTINCT FROM s.retweet_count THEN 'updated'
            ELSE 'kept' END AS action
FROM ${last_rows} s
FULL JOIN ${collected_batch} b USING (channel, subject, str_id)
