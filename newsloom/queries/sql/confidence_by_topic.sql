SELECT predicted_label_name AS topic, count(*) AS n, avg(confidence) AS mean_confidence,
       stddev_samp(confidence) AS std_confidence,
       (row_number() OVER (ORDER BY avg(confidence) DESC, predicted_label_name))::INT AS rank
FROM ${stored_predictions}
WHERE predicted_label_name IS NOT NULL
GROUP BY predicted_label_name
