SELECT row_id, text[:500] AS text, truth.label_name AS true_label, predicted.label_name AS pred_label,
       confidence, correct
FROM ${encoder_examples} AS example
LEFT JOIN topics AS truth ON truth.label = example.label
LEFT JOIN topics AS predicted ON predicted.label = prediction
