-- The rows of a relation named texts with their lexicon score.
SELECT *, sign(score) AS polarity,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' WHEN score = 0 THEN 'neutral' END AS label
FROM (
    SELECT texts.*,
           CASE WHEN clean_text IS NOT NULL THEN coalesce(n, 0)::INTEGER END AS n_hits,
           CASE WHEN clean_text IS NOT NULL THEN coalesce(total, 0)::BIGINT END AS score
    FROM texts
    LEFT JOIN (SELECT row_id, count(*) AS n, sum(contribution) AS total FROM ${hits} GROUP BY ALL) USING (row_id)
)
