-- Both corpora in one shape.
SELECT *, concat(title, ' ', description) AS text, year(collected_at AT TIME ZONE 'UTC') AS collected_year
FROM (
    SELECT 'regional' AS corpus, row_id, source, language, title, description, published_at AS published,
           year, collected_at
    FROM regional_articles
    UNION ALL
    SELECT 'world', row_id, source, language, title, description, published, year, collected_at
    FROM world_articles
)
