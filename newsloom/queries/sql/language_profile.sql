WITH counts AS (SELECT coalesce(language, 'unknown') AS code, count(*) AS n FROM regional_articles GROUP BY 1)
SELECT coalesce(sum(n), 0)::BIGINT AS n_articles,
       coalesce(list(code ORDER BY n DESC, code), [])[:3] AS top_languages,
       coalesce(list(n ORDER BY n DESC, code), [])[:3] AS top_counts,
       coalesce(100 * sum(n) FILTER (code = 'en') / sum(n), 0) AS english_pct,
       CASE WHEN english_pct >= 95 THEN 'english' WHEN english_pct >= 80 THEN 'mostly_english'
            ELSE 'multilingual' END AS tier,
       coalesce(list(code ORDER BY code) FILTER (code IN ('am', 'ha', 'ig', 'so', 'sw', 'yo', 'zu')), [])
           AS regional_languages
FROM counts
