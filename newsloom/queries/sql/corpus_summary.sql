SELECT corpus, count(row_id) AS n_articles, min(year) AS min_year, max(year) AS max_year,
       100 * count(year) / nullif(count(row_id), 0) AS year_coverage_pct,
       count(DISTINCT source) AS n_sources, count(DISTINCT language) AS n_languages,
       count(DISTINCT topic) FILTER (topic <> 'Unclassified') AS n_topics
FROM (VALUES ('regional'), ('world')) AS corpora(corpus) LEFT JOIN ${topical_articles} USING (corpus)
GROUP BY corpus
