SELECT corpus, coalesce(source, '') AS source, count(*) AS n_articles, count(year) AS n_year,
       count(published_ts) AS n_date,
       count(*) FILTER (published_ts IS NULL AND regexp_matches(published, '[^\s\v\x{85}\pZ]')) AS n_unreadable,
       count(coalesce(description, title)) AS n_text, count(collected_at) AS n_collected
FROM ${all_articles} JOIN ${parse_dates} USING (corpus, row_id)
GROUP BY 1, 2
