SELECT row_id, source, title, published_at
FROM regional_articles JOIN ${parse_dates} USING (row_id)
WHERE corpus = 'regional' AND coalesce(published_ts >= TIMESTAMPTZ '2024-11-20 00:00:00+00', true)
