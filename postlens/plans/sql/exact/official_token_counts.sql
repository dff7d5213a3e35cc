SELECT subject, sum(len(kept))::BIGINT AS n_tokens
FROM ${light_unigrams}
WHERE channel = 'official' AND len(kept) > 0
GROUP BY ALL
