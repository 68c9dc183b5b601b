SELECT * EXCLUDE (labels_match), (row_number() OVER (ORDER BY confidence DESC, row_id))::INT AS rank
FROM ${align_labellings}
WHERE prediction <> old_label
QUALIFY rank <= 10
