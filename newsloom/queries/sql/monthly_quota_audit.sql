WITH cells AS (
    SELECT country, topic, year, month, count(*) AS size FROM regional_articles
    WHERE source = 'search' AND country IS NOT NULL AND topic IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT count(*) AS n_cells, avg(size) AS mean_size, max(size) AS max_size,
       count(*) FILTER (size > 1) AS n_over_quota,
       coalesce(
           list(concat_ws('|', country, topic, year, month, size) ORDER BY country, topic, year, month)
               FILTER (size > 1),
           []
       )[:5] AS first_cases
FROM cells
