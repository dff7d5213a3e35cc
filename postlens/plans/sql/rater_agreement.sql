WITH entries AS (
    SELECT *
    FROM (
        SELECT row_id, generate_subscripts(annotations, 1) AS place, unnest(annotations, max_depth := 2)
        FROM post_labels
    )
    WHERE rater IS NOT NULL AND result IN ('positive', 'negative', 'neutral')
), compared AS (
    SELECT a.rater, count(*) AS n, avg((a.result = b.result)::INTEGER) AS agreement
    FROM entries a
    JOIN entries b ON a.row_id = b.row_id AND a.place != b.place
    GROUP BY ALL
)
SELECT rater, count(*) AS n_labels, coalesce(n, 0) AS n_compared, agreement, avg(confidence) AS mean_confidence
FROM entries
LEFT JOIN compared USING (rater)
GROUP BY ALL
