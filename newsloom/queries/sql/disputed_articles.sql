SELECT row_id, title, description, prediction, confidence, old_label, old_confidence
FROM world_articles JOIN ${align_labellings} USING (row_id)
WHERE prediction <> old_label
