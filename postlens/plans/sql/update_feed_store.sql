SELECT channel, subject, created_at::DATE AS day,
       count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_added, count(*) AS n_after,
       coalesce(sum(favorite_count), 0)::BIGINT AS favorites
FROM ${updated_store}
GROUP BY ALL
