WITH remaining AS (
    SELECT *, year(published_ts AT TIME ZONE 'UTC') AS date_year,
           trunc(median(year) OVER (PARTITION BY source)) AS source_year
    FROM ${all_articles}
    JOIN ${parse_dates} USING (corpus, row_id)
    JOIN ${relative_years} USING (corpus, row_id)
    JOIN ${annotate_languages} USING (row_id)
    WHERE corpus = 'regional'
      AND row_id IN (SELECT min(row_id) FROM regional_articles WHERE title IS NOT NULL GROUP BY title)
      AND row_id IN (SELECT row_id FROM ${keep_reachable_articles})
), paired AS (
    SELECT row_id, language_code, lower(text) AS text, unnest((SELECT list(topics) FROM topics)) AS topic
    FROM remaining
), scores AS (
    SELECT row_id, topic.label, topic.label_name,
           len([1 FOR entry IN topic.keywords
                IF entry.lang = chosen AND entry.keyword <> '' AND contains(text, entry.keyword)]) AS score
    FROM (SELECT *, if(list_contains([entry.lang FOR entry IN topic.keywords], language_code),
                       language_code, 'en') AS chosen
          FROM paired)
), labelled AS (
    SELECT row_id, first(label_name ORDER BY score DESC, label) AS best_name,
           max(score) / nullif(sum(score), 0) AS share
    FROM scores GROUP BY row_id
)
SELECT row_id, source, title, language_code, language_name,
       if(share >= 0.3, best_name, 'Unclassified') AS label_name, if(share >= 0.3, share, 0) AS confidence,
       coalesce(remaining.year, if(date_year BETWEEN 1900 AND 2100, date_year, NULL), relative_year, source_year,
                if(collected_year BETWEEN 1900 AND 2100, collected_year, NULL))::INT AS year,
       CASE WHEN remaining.year IS NOT NULL THEN 'existing'
            WHEN date_year BETWEEN 1900 AND 2100 THEN 'date'
            WHEN relative_year IS NOT NULL THEN 'relative'
            WHEN source_year IS NOT NULL THEN 'source_median'
            WHEN collected_year BETWEEN 1900 AND 2100 THEN 'collected'
            ELSE 'none' END AS year_method
FROM remaining JOIN labelled USING (row_id)
