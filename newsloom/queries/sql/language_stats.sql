SELECT language_name, count(*) AS n_articles,
       round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS pct,
       round_even(850 * count(*) FILTER (language_confidence > 0) / count(*), 0) / 1000 AS avg_confidence,
       (row_number() OVER (ORDER BY count(*) DESC, language_name))::INT AS rank
FROM ${annotate_languages}
GROUP BY language_name
