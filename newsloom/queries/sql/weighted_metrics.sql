WITH examples AS (
    SELECT label, prediction, count(*) OVER (PARTITION BY label) AS n_true,
           count(*) OVER (PARTITION BY prediction) AS n_predicted
    FROM ${stored_predictions} JOIN world_articles USING (row_id)
    WHERE label BETWEEN 0 AND 5
)
SELECT count(*) AS n_examples, avg((label = prediction)::INT) AS accuracy,
       avg(if(label = prediction, n_true / n_predicted, 0)) AS precision_weighted, accuracy AS recall_weighted,
       avg(if(label = prediction, 2 * n_true / (n_true + n_predicted), 0)) AS f1_weighted
FROM examples
HAVING count(*) > 0
