SELECT title, min(row_id) AS row_id, first(source ORDER BY row_id) AS source, first(url ORDER BY row_id) AS url,
       count(*) AS n_seen, max(collected_at) AS last_collected_at
FROM regional_articles
WHERE title IS NOT NULL
GROUP BY title
