WITH english AS (
    SELECT row_id, lower(concat(title, ' ', description)) AS text FROM world_articles WHERE lower(language) LIKE 'en%'
), counts AS (
    SELECT row_id, term, count(*)::INT AS n
    FROM (SELECT row_id, unnest(regexp_extract_all(text, '[\pL\pN_]{2,}')) AS term FROM english)
    ANTI JOIN (SELECT unnest(stop_words) AS term FROM languages) USING (term)
    GROUP BY row_id, term
), vocabulary AS (
    SELECT term FROM counts GROUP BY term
    HAVING count(*) >= 2 AND 100 * count(*) <= 95 * (SELECT count(*) FROM english)
    ORDER BY sum(n) DESC, term LIMIT 5000
)
SELECT row_id, term, n FROM counts JOIN vocabulary USING (term)
