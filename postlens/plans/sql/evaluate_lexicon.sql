WITH cells AS (
    SELECT rated, unnest(['positive', 'negative', 'neutral']) AS predicted
    FROM (SELECT unnest(['positive', 'negative', 'neutral']) AS rated)
), pairs AS (
    SELECT row_id, annotations[1].result AS rated, label AS predicted
    FROM ${scored_posts}
    JOIN post_labels USING (row_id)
)
SELECT *,
       n_posts / nullif(sum(n_posts) OVER (PARTITION BY rated), 0) AS share_of_rated,
       n_posts / nullif(sum(n_posts) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM (
    SELECT rated, predicted, count(row_id) AS n_posts FROM cells LEFT JOIN pairs USING (rated, predicted) GROUP BY ALL
)
