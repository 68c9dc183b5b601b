WITH targets AS (SELECT DISTINCT country, topic, pending FROM ${request_grid}),
found AS (SELECT country, topic, count(*) AS n FROM ${parse_search_responses} GROUP BY ALL)
SELECT country, topic,
       CASE WHEN NOT pending THEN 'skipped' WHEN n > 0 THEN 'collected' ELSE 'pending' END AS outcome,
       CASE WHEN pending THEN coalesce(n, 0) ELSE 0 END AS n_articles
FROM targets LEFT JOIN found USING (country, topic)
