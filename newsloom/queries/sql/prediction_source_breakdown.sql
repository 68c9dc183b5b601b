WITH hits AS (
    SELECT row_id, first(label ORDER BY score DESC, label) AS best, max(score) AS top, sum(score) AS total
    FROM ${own_keyword_scores} WHERE corpus = 'world' GROUP BY row_id
), decided AS (
    SELECT *, confidence < threshold_pct / 100 AS doubtful,
           if(doubtful AND top > 0, 'keyword_fallback', 'ml_model') AS decider,
           if(decider = 'ml_model', prediction, best) AS final,
           if(decider = 'ml_model', confidence, top / (total::DOUBLE + 1e-6)) AS sureness,
           count(*) OVER (PARTITION BY threshold_pct) AS n_all
    FROM ${stored_predictions} JOIN hits USING (row_id), (VALUES (40), (50)) AS thresholds(threshold_pct)
)
SELECT threshold_pct, coalesce(decider, 'all') AS prediction_source, coalesce(final::VARCHAR, 'all') AS label,
       count(*) AS n_articles, 100 * count(*) / max(n_all) AS pct,
       count(*) FILTER (doubtful) AS n_doubtful, count(*) FILTER (final <> prediction) AS n_overruled,
       avg(sureness) AS mean_confidence, min(sureness) AS min_confidence
FROM decided
GROUP BY threshold_pct, CUBE (decider, final)
