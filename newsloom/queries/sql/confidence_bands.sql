WITH banded AS (
    SELECT row_id, CASE WHEN confidence < 0.4 THEN 'low' WHEN confidence < 0.6 THEN 'medium'
                        WHEN confidence <= 0.8 THEN 'high' ELSE 'very_high' END AS band
    FROM ${stored_predictions}
)
SELECT band, count(row_id) AS n, 100 * count(row_id) / nullif(sum(count(row_id)) OVER (), 0) AS pct
FROM (VALUES ('low'), ('medium'), ('high'), ('very_high')) AS bands(band) LEFT JOIN banded USING (band)
GROUP BY band
