SELECT row_id, n_hits, score, label FROM ${scored_posts}
