SELECT row_id, id, coalesce(latest.topic_id, prediction) AS topic_id,
       if(review_id IS NULL, predicted_label_name, latest.topic_label) AS topic_label,
       confidence AS topic_conf, review_id IS NOT NULL AS corrected
FROM ${stored_predictions} JOIN world_articles USING (row_id) LEFT JOIN ${stream_corrections} AS latest USING (id)
