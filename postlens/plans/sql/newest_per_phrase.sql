SELECT subject, run_date,
       row_number() OVER (PARTITION BY subject, run_date ORDER BY created_at DESC, id DESC)::INTEGER AS recency_rank,
       id, created_at AS posted_at, count(*) OVER (PARTITION BY subject, run_date) AS n_matches
FROM (SELECT *, created_at::DATE + 1 AS run_date FROM ${search_matches})
QUALIFY recency_rank <= 25
