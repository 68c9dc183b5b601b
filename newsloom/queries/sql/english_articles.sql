SELECT row_id, language, title FROM world_articles WHERE lower(language) IN ('en', 'eng', 'english')
