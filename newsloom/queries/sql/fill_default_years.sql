WITH defaults AS (
    SELECT name AS source, try_cast(value AS INT) AS default_year
    FROM collector_settings WHERE kind = 'default_year' AND regexp_full_match(value, '\d{4}')
)
SELECT row_id, source, coalesce(article.year, default_year) AS year,
       article.year IS NULL AND default_year IS NOT NULL AS filled
FROM world_articles AS article LEFT JOIN defaults USING (source)
