-- The labelled world articles with the encoder's usable logits, decoded.
WITH shifted AS (
    SELECT row_id, list_position(logits, list_max(logits)) - 1 AS prediction,
           [exp(logit::DOUBLE - list_max(logits)::DOUBLE) FOR logit IN logits] AS powers
    FROM model_outputs
    WHERE len(logits) = 6 AND len([1 FOR logit IN logits IF isfinite(logit)]) = 6
)
SELECT row_id, label, prediction, label = prediction AS correct, coalesce(description, '') AS text,
       [power / list_sum(powers) FOR power IN powers] AS probs, 1 / list_sum(powers) AS confidence
FROM shifted JOIN world_articles USING (row_id)
WHERE label BETWEEN 0 AND 5
