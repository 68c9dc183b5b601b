SELECT 'manual' AS origin, line_id AS example_id, text, language_code, label FROM manual_labels
UNION ALL
SELECT 'review', review_id, concat(title, ' ', description), language_code, verdict
FROM ${typed_reviews} WHERE verdict IS NOT NULL
