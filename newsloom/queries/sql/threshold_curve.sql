WITH predictions AS ${stored_predictions}
SELECT step::INT AS step, step / 20 AS threshold, count(row_id) AS n_at_least,
       100 * count(row_id) / nullif((SELECT count(*) FROM predictions), 0) AS pct
FROM range(21) AS steps(step) LEFT JOIN predictions ON confidence >= step / 20
GROUP BY step
