WITH stories AS (
    SELECT * FROM ${topical_articles}
    WHERE title IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY corpus, title)
)
SELECT corpus, year, topic, count(*) AS n_articles,
       (sum(count(*)) OVER (PARTITION BY corpus, year))::BIGINT AS year_total, n_articles / year_total AS share
FROM stories
WHERE year IS NOT NULL
GROUP BY corpus, year, topic
