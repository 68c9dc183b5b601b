SELECT count(*) AS n_articles, count(predicted_label_id) AS n_classified, n_articles - n_classified AS n_unclassified,
       100 * n_classified / nullif(n_articles, 0) AS classified_pct,
       avg(nullif(prediction_confidence, 0)) AS mean_confidence,
       count(*) FILTER (prediction_confidence > 0.6) AS n_high,
       count(*) FILTER (prediction_confidence BETWEEN 0.4 AND 0.6) AS n_medium,
       count(*) FILTER (prediction_confidence >= 0.3 AND prediction_confidence < 0.4) AS n_low
FROM ${keyword_labels}
