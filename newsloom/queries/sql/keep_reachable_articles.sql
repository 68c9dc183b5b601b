SELECT row_id, source, country, title, url
FROM regional_articles
WHERE url IN (SELECT url FROM ${link_verdicts} WHERE passed)
