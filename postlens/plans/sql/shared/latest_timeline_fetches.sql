SELECT * FROM timeline_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
