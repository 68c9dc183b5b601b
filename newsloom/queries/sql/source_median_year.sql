SELECT corpus, source, trunc(median(year))::INT AS source_year
FROM ${all_articles}
WHERE source IS NOT NULL AND year IS NOT NULL
GROUP BY corpus, source
