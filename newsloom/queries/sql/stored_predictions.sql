-- The stored classifier's usable outputs, decoded.
WITH decoded AS (
    SELECT row_id, probs, list_position(probs, list_max(probs)) - 1 AS prediction, list_max(probs) AS confidence
    FROM model_outputs
    WHERE len(probs) = 6 AND len([1 FOR value IN probs IF isfinite(value)]) = 6
)
SELECT decoded.*, label_name AS predicted_label_name FROM decoded LEFT JOIN topics ON label = prediction
