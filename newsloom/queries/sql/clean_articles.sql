SELECT row_id, source, country, title, url, published_ts AS published_at, length(title)::INT AS title_length
FROM regional_articles JOIN ${parse_dates} USING (row_id)
WHERE corpus = 'regional' AND title IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY title)
