SELECT id, review_id, correction AS topic_id, label_name AS topic_label,
       count(*) OVER (PARTITION BY id) AS n_corrections
FROM ${typed_reviews} LEFT JOIN topics ON label = correction
WHERE id IS NOT NULL AND correction IS NOT NULL
QUALIFY review_id = max(review_id) OVER (PARTITION BY id)
