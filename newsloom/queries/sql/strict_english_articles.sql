SELECT row_id,
       regexp_replace(concat(title, ' ', description), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS combined_text,
       len(regexp_extract_all(combined_text, '[A-Za-z]'))
           / greatest(1, len(regexp_extract_all(combined_text, '\pL'))) AS ascii_ratio,
       len(regexp_extract_all(combined_text, '[A-Za-z]{2,}'))::INT AS ascii_words
FROM world_articles
WHERE lower(language) LIKE 'en%' AND ascii_ratio >= 0.6 AND ascii_words >= 3
