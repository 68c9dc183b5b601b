SELECT coalesce(url, '') AS url, min(row_id) AS first_row_id, count(*) AS n_articles
FROM regional_articles
GROUP BY 1
