WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY confidence DESC, row_id) AS highest,
           row_number() OVER (ORDER BY confidence, row_id) AS lowest
    FROM ${stored_predictions} JOIN world_articles USING (row_id)
)
SELECT side, place::INT AS rank, row_id, predicted_label_name AS label_name, confidence,
       concat(title[:70], if(length(title) > 70, '...', '')) AS snippet
FROM ranked UNPIVOT (place FOR side IN (highest, lowest))
WHERE place <= 10
