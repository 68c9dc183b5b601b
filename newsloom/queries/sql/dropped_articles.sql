SELECT row_id, title, description, url, if(reached IS NULL, 'unchecked', 'broken') AS link_state
FROM regional_articles
LEFT JOIN (SELECT url, bool_or(passed) AS reached FROM ${link_verdicts} GROUP BY url) USING (url)
WHERE reached IS NOT true
