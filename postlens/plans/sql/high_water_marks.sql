SELECT handle, since_id, count(id) AS n_new, coalesce(max(id), since_id) AS next_since_id,
       arg_max(created_at, id) AS newest_at
FROM tracked_accounts
LEFT JOIN ${new_official_posts} USING (handle)
GROUP BY handle, since_id
