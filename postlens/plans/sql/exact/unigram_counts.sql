SELECT channel, subject, term, count(*) AS n_uses,
       sum(count(*)) OVER (PARTITION BY channel, subject)::BIGINT AS n_tokens
FROM (SELECT channel, subject, unnest(kept) AS term FROM ${light_unigrams})
GROUP BY channel, subject, term
