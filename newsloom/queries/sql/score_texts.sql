WITH lists AS (
    SELECT list(coalesce(words, []) ORDER BY label) AS by_label
    FROM range(6) AS classes(label) LEFT JOIN ${english_keywords} USING (label)
), scored AS (
    SELECT row_id, text, [len([1 FOR word IN words IF contains(lower(text), word)]) FOR words IN by_label] AS logits
    FROM (SELECT row_id, coalesce(title, '') AS text, (SELECT by_label FROM lists) AS by_label FROM world_articles)
), decoded AS (
    SELECT row_id, text, list_position(logits, list_max(logits)) - 1 AS predicted_label_id,
           1 / list_sum([exp(logit - list_max(logits)) FOR logit IN logits]) AS confidence
    FROM scored
)
SELECT row_id, text, predicted_label_id, label_name AS predicted_label_name, confidence
FROM decoded LEFT JOIN topics ON label = predicted_label_id
