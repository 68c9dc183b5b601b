WITH aligned AS (
    SELECT prediction, label, predicted_label_id AS by_keywords
    FROM ${stored_predictions} JOIN world_articles USING (row_id) JOIN ${keyword_labels} USING (row_id)
), counts AS (
    SELECT 'keyword_all' AS comparison, count(*) AS n_compared, count(*) FILTER (prediction = by_keywords) AS n_matches
    FROM aligned
    UNION ALL
    SELECT 'keyword_classified', count(by_keywords), count(*) FILTER (prediction = by_keywords) FROM aligned
    UNION ALL
    SELECT 'stored_label', count(*), count(*) FILTER (prediction = label) FROM aligned WHERE label BETWEEN 0 AND 5
)
SELECT *, n_compared - n_matches AS n_mismatches, n_matches / nullif(n_compared, 0) AS agreement FROM counts
