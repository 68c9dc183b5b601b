SELECT corpus, year, count(*) AS n_articles, (row_number() OVER (PARTITION BY corpus ORDER BY year DESC))::INT AS rank
FROM ${infer_years}
WHERE year IS NOT NULL
GROUP BY corpus, year
QUALIFY rank <= 20
