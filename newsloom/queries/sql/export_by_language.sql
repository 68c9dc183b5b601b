SELECT row_id, language_code, language_name, nullif(title, '') AS title, nullif(url, '') AS url
FROM regional_articles JOIN ${annotate_languages} USING (row_id)
WHERE language_code <> 'unknown'
