SELECT channel, subject,
       row_number() OVER (PARTITION BY channel, subject ORDER BY engagement DESC, str_id)::INTEGER AS post_rank,
       str_id, created_at, full_text, engagement
FROM ${last_rows}
QUALIFY post_rank <= 3
