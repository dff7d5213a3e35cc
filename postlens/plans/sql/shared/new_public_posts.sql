SELECT *
FROM ${search_matches}
QUALIFY row_number() OVER (PARTITION BY subject, created_at::DATE ORDER BY created_at DESC, id DESC) <= 10000
