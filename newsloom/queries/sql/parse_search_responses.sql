WITH elements AS (
    SELECT *, unnest(articles) AS article, generate_subscripts(articles, 1) AS position FROM ${search_pages}
)
SELECT response_id, position::INT AS position, country, topic,
       year(month_start)::INT AS year, month(month_start)::INT AS month,
       CASE json_type(article, '$.title') WHEN 'VARCHAR' THEN article ->> '$.title' END AS title,
       CASE json_type(article, '$.url') WHEN 'VARCHAR' THEN article ->> '$.url' END AS url,
       CASE json_type(article, '$.seendate') WHEN 'VARCHAR' THEN article ->> '$.seendate' END AS published_at,
       CASE json_type(article, '$.domain') WHEN 'VARCHAR' THEN article ->> '$.domain' END AS domain,
       CASE json_type(article, '$.language') WHEN 'VARCHAR' THEN article ->> '$.language' END AS language,
       CASE WHEN json_type(article, '$.tone') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (article ->> '$.tone')::DOUBLE END AS tone
FROM elements
