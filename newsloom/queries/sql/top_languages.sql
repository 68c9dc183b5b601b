SELECT language, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, language))::INT AS rank
FROM regional_articles
WHERE language IS NOT NULL
GROUP BY language
QUALIFY rank <= 10
