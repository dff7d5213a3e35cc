SELECT row_id, str_id, annotations[1].result AS label, annotations[1].rater AS rater,
       annotations[1].confidence AS confidence, coalesce(len(annotations), 0)::INTEGER AS n_annotations
FROM stored_posts
LEFT JOIN post_labels USING (row_id)
