-- Every article of both corpora with its completed year and its keyword topic.
WITH labelled AS (
    SELECT corpus, row_id,
           if(max(score) > 0 AND 10 * max(score) >= 3 * sum(score),
              first(label_name ORDER BY score DESC, label), 'Unclassified') AS topic
    FROM ${own_keyword_scores}
    GROUP BY corpus, row_id
)
SELECT corpus, row_id, title, source, language, dated.year, topic
FROM ${all_articles} JOIN ${infer_years} AS dated USING (corpus, row_id) JOIN labelled USING (corpus, row_id)
