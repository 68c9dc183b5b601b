WITH predictions AS (SELECT * FROM ${stored_predictions} JOIN world_articles USING (row_id)),
disputed AS (
    SELECT row_id, -confidence AS urgency FROM predictions
    WHERE label IS DISTINCT FROM prediction ORDER BY confidence DESC, row_id LIMIT 33
)
SELECT (row_number() OVER (ORDER BY urgency NULLS LAST, confidence, row_id))::INT AS rank,
       if(urgency IS NULL, 'low_confidence', 'disagreement') AS reason, row_id, language, title, description,
       predicted_label_name, confidence, label AS old_label, url, '' AS manual_label, '' AS review_notes
FROM predictions LEFT JOIN disputed USING (row_id)
QUALIFY rank <= 100
