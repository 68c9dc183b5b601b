SELECT row_id, prediction, confidence, predicted_label_id AS old_label, prediction_confidence AS old_confidence,
       coalesce(prediction = predicted_label_id, false) AS labels_match
FROM ${stored_predictions} LEFT JOIN ${keyword_labels} USING (row_id)
