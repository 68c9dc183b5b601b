WITH support AS (SELECT DISTINCT code, unnest(models) AS model FROM languages)
SELECT model, count(row_id) AS n_covered, (SELECT count(*) FROM regional_articles) AS n_articles,
       100 * count(row_id) / greatest(1, (SELECT count(*) FROM regional_articles)) AS coverage_pct,
       row_number() OVER (ORDER BY count(row_id) DESC, model) = 1 AS recommended
FROM support LEFT JOIN regional_articles ON language = code
WHERE model IS NOT NULL
GROUP BY model
