SELECT topic, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM regional_articles
WHERE topic IS NOT NULL
GROUP BY topic
