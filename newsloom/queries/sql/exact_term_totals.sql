-- How often every word and word pair occurs in each corpus and in both.
WITH words AS (
    SELECT corpus, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS own FROM ${all_articles}
), terms AS (
    SELECT corpus, unnest(own || [own[i] || ' ' || own[i + 1] FOR i IN range(1, len(own))]) AS term FROM words
)
SELECT coalesce(corpus, 'all') AS scope, term, count(*) AS n FROM terms GROUP BY GROUPING SETS ((corpus, term), (term))
