SELECT language_code, (row_number() OVER (PARTITION BY language_code ORDER BY row_id))::INT AS rank,
       row_id, title, language_name, language_confidence, source_name
FROM regional_articles JOIN ${annotate_languages} USING (row_id)
QUALIFY rank <= 5
