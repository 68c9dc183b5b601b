-- The area follows from the sum of the positives' mid-ranks.
WITH cases AS (
    SELECT label, unnest(probs) AS score, unnest(range(6)) AS class FROM ${encoder_examples}
), ranked AS (
    SELECT scope, positive,
           rank() OVER (PARTITION BY scope ORDER BY score)
               + (count(*) OVER (PARTITION BY scope, score) - 1) / 2 AS mid_rank
    FROM (SELECT unnest([class::VARCHAR, 'micro']) AS scope, score, label = class AS positive FROM cases)
)
SELECT scope, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT unnest(['0', '1', '2', '3', '4', '5', 'micro']) AS scope) LEFT JOIN ranked USING (scope)
GROUP BY scope
