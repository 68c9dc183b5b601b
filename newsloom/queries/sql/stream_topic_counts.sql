SELECT (collected_at AT TIME ZONE 'UTC')::DATE AS day, predicted_label_name, count(*) AS n_articles,
       avg(prediction_confidence) AS mean_confidence
FROM world_articles JOIN ${keyword_labels} USING (row_id)
WHERE collected_at IS NOT NULL
GROUP BY ALL
