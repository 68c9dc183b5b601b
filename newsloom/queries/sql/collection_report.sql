WITH counts AS (
    SELECT 'total' AS level, 'all' AS name, count(*) AS n_articles FROM regional_articles
    UNION ALL
    SELECT 'source', source, count(*) FROM regional_articles GROUP BY source
    UNION ALL
    SELECT 'country', country, count(*) FROM regional_articles
    WHERE source = 'search' AND country IS NOT NULL GROUP BY country
)
SELECT *, (row_number() OVER (PARTITION BY level ORDER BY n_articles DESC, name))::INT AS rank,
       CASE level WHEN 'country'
           THEN 13 * 12 * (SELECT count(DISTINCT year) FROM regional_articles WHERE source = 'search')
       END AS expected
FROM counts
