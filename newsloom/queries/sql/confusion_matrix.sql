WITH cells AS (
    SELECT (cell // 6)::INT AS true_label, (cell % 6)::INT AS predicted_label FROM range(36) AS numbers(cell)
)
SELECT true_label, predicted_label, count(row_id) AS n,
       count(row_id) / greatest(1, sum(count(row_id)) OVER (PARTITION BY true_label)) AS rate
FROM cells LEFT JOIN ${encoder_examples} ON label = true_label AND prediction = predicted_label
GROUP BY true_label, predicted_label
