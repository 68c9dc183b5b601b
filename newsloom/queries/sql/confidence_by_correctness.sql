SELECT scope, count(row_id) AS n, avg(confidence) AS mean_confidence, median(confidence) AS median_confidence
FROM (VALUES ('all'), ('correct'), ('wrong')) AS scopes(scope)
LEFT JOIN ${encoder_examples} ON scope IN ('all', if(correct, 'correct', 'wrong'))
GROUP BY scope
