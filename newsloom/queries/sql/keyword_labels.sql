WITH paired AS (
    SELECT row_id, trim(regexp_replace(lower(concat(title, ' ', description)), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS text,
           unnest((SELECT list(own) FROM ${english_keywords} AS own)) AS topic
    FROM world_articles
), scores AS (
    SELECT row_id, topic.label, topic.label_name, len([1 FOR word IN topic.words IF contains(text, word)]) AS score
    FROM paired
), best AS (
    SELECT *, score / nullif(sum(score) OVER (PARTITION BY row_id), 0) AS share
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, label) = 1
)
SELECT row_id, if(share >= 0.3, label, NULL) AS predicted_label_id,
       if(share >= 0.3, label_name, 'Unclassified') AS predicted_label_name,
       if(share >= 0.3, share, 0) AS prediction_confidence, if(share >= 0.3, score, 0)::INT AS keyword_hits
FROM best
