WITH hits AS (
    SELECT row_id, first(label ORDER BY score DESC, label) AS best, max(score) AS top, sum(score) AS total
    FROM ${own_keyword_scores} WHERE corpus = 'world' GROUP BY row_id
), decided AS (
    SELECT *, confidence < 0.5 AND top > 0 AS overruled, if(overruled, best, prediction) AS final
    FROM ${stored_predictions} JOIN hits USING (row_id)
)
SELECT row_id, final AS predicted_label_id, label_name AS predicted_label_name,
       if(overruled, top / (total::DOUBLE + 1e-6), confidence) AS prediction_confidence,
       if(overruled, 'keyword_fallback', 'ml_model') AS prediction_source
FROM decided LEFT JOIN topics ON label = final
