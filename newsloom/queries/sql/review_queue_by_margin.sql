WITH margins AS (
    SELECT *, confidence - list_sort(probs)[5] AS margin FROM ${stored_predictions} JOIN world_articles USING (row_id)
)
SELECT (row_number() OVER (ORDER BY margin, row_id))::INT AS rank, row_id, title, url, predicted_label_name,
       confidence, margin, '' AS manual_label, '' AS review_notes
FROM margins
QUALIFY rank <= 100
