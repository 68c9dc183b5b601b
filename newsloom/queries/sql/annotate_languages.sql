WITH scored AS (
    SELECT row_id, text,
           length(regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) < 10 AS too_short,
           list_transform(
               [['the', 'and', 'of', 'to', 'in', 'is', 'for'],
                ['le', 'la', 'les', 'de', 'des', 'que', 'pour', 'avec'],
                ['el', 'la', 'los', 'las', 'de', 'que', 'para', 'con'],
                ['que', 'para', 'com', 'por', 'não', 'mais']],
               lambda markers: len(list_filter(markers, lambda word: contains(lower(text), ' ' || word || ' ')))
           ) AS hits
    FROM (SELECT row_id, concat_ws(' ', title, description) AS text FROM regional_articles)
), detected AS (
    SELECT row_id,
           CASE WHEN too_short THEN 'unknown'
                WHEN regexp_matches(text, '[\x{0600}-\x{06FF}]') THEN 'ar'
                WHEN list_max(hits) = 0 THEN 'unknown'
                ELSE ['en', 'fr', 'es', 'pt'][list_position(hits, list_max(hits))] END AS language_code,
           if(too_short, 0, 0.85)::DOUBLE AS language_confidence
    FROM scored
)
SELECT detected.*, coalesce(name, upper(language_code)) AS language_name
FROM detected LEFT JOIN languages ON code = language_code
