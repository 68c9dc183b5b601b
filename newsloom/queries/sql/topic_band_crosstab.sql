SELECT prediction AS label, predicted_label_name AS label_name,
       count(*) FILTER (confidence <= 0.4) AS n_low,
       count(*) FILTER (confidence > 0.4 AND confidence <= 0.6) AS n_medium,
       count(*) FILTER (confidence > 0.6 AND confidence <= 0.8) AS n_high,
       count(*) FILTER (confidence > 0.8) AS n_very_high
FROM ${stored_predictions}
WHERE confidence > 0 AND confidence <= 1
GROUP BY ALL
