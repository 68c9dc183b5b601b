SELECT country, topic, month_start, count(response_id) AS n_responses,
       CASE WHEN count(response_id) = 0 THEN 'not_fetched'
            WHEN count(*) FILTER (status = 200) = 0 THEN 'failed'
            ELSE 'no_articles' END AS reason
FROM ${request_grid} LEFT JOIN ${search_pages} USING (country, topic, month_start)
GROUP BY ALL
HAVING count(*) FILTER (len(articles) > 0) = 0
