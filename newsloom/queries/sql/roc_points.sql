WITH cases AS (
    SELECT label, unnest(probs) AS threshold, unnest(range(6)) AS class
    FROM ${stored_predictions} JOIN world_articles USING (row_id)
    WHERE label BETWEEN 0 AND 5
), scoped AS (
    SELECT unnest([class::VARCHAR, 'micro']) AS scope, threshold, label = class AS positive FROM cases
)
SELECT DISTINCT scope, threshold,
       count(*) FILTER (positive) OVER above AS tp, count(*) FILTER (NOT positive) OVER above AS fp,
       tp / nullif(count(*) FILTER (positive) OVER whole, 0) AS tpr,
       fp / nullif(count(*) FILTER (NOT positive) OVER whole, 0) AS fpr
FROM scoped
WINDOW whole AS (PARTITION BY scope), above AS (PARTITION BY scope ORDER BY threshold DESC)
