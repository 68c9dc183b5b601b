WITH predictions AS ${stored_predictions},
boxes AS (
    SELECT prediction, quantile_cont(confidence, 0.25) AS q1, median(confidence) AS median,
           quantile_cont(confidence, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM predictions GROUP BY prediction
), fenced AS (
    SELECT *, confidence BETWEEN q1 - reach AND q3 + reach AS inside FROM predictions JOIN boxes USING (prediction)
)
SELECT prediction AS label, count(*) AS n, q1, median, q3,
       least(q1, min(confidence) FILTER (inside)) AS whisker_low,
       greatest(q3, max(confidence) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY prediction, q1, median, q3
