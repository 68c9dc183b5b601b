-- Every article of both corpora against each topic's keywords in the article's language.
WITH paired AS (
    SELECT corpus, row_id, language, lower(text) AS text, unnest((SELECT list(topics) FROM topics)) AS topic
    FROM ${all_articles}
), listed AS (
    SELECT *, if(list_contains([entry.lang FOR entry IN topic.keywords], language), language, 'en') AS chosen
    FROM paired
)
SELECT corpus, row_id, topic.label::INT AS label, topic.label_name,
       len([1 FOR entry IN topic.keywords
            IF CASE WHEN entry.lang = chosen THEN entry.keyword <> '' AND contains(text, entry.keyword) END
       ])::INT AS score
FROM listed
