SELECT line_id, label, (ntile(5) OVER (PARTITION BY label ORDER BY line_id))::INT AS fold
FROM manual_labels
WHERE label BETWEEN 0 AND 5
