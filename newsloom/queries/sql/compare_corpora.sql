WITH counts AS (
    SELECT dimension, value, count(*) FILTER (corpus = 'regional') AS regional_count,
           count(*) FILTER (corpus = 'world') AS world_count
    FROM (SELECT corpus, topic, year::VARCHAR AS year, language, source FROM ${topical_articles})
    UNPIVOT (value FOR dimension IN (topic, year, language, source))
    GROUP BY dimension, value
)
SELECT dimension, value,
       regional_count, 100 * regional_count / nullif(sum(regional_count) OVER whole, 0) AS regional_pct,
       world_count, 100 * world_count / nullif(sum(world_count) OVER whole, 0) AS world_pct
FROM counts
WINDOW whole AS (PARTITION BY dimension)
