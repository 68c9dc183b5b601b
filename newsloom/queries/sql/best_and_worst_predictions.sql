SELECT correct, (row_number() OVER (PARTITION BY correct ORDER BY round(confidence, 12) DESC, row_id))::INT AS rank,
       row_id, label AS true_label, prediction AS predicted_label, confidence, text[:200] AS text
FROM ${encoder_examples}
QUALIFY rank <= 10
