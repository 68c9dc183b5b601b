SELECT coalesce(prediction::VARCHAR, 'all') AS scope, count(*) AS n, 100 * count(*) / max(count(*)) OVER () AS pct,
       avg(confidence) AS mean_confidence, median(confidence) AS median_confidence,
       stddev_samp(confidence) AS std_confidence, min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM ${stored_predictions}
GROUP BY ROLLUP (prediction)
HAVING count(*) > 0
