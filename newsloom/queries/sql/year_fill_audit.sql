SELECT corpus, count(row_id) AS n_articles,
       count(*) FILTER (year_method <> 'existing') AS missing_before,
       count(*) FILTER (year_method = 'date') AS by_date,
       count(*) FILTER (year_method = 'relative') AS by_relative,
       count(*) FILTER (year_method = 'source_median') AS by_source_median,
       count(*) FILTER (year_method = 'collected') AS by_collected,
       count(*) FILTER (year_method = 'none') AS missing_after,
       100 * (missing_before - missing_after) / nullif(missing_before, 0) AS filled_pct,
       100 * missing_before / nullif(n_articles, 0) AS missing_before_pct,
       100 * missing_after / nullif(n_articles, 0) AS missing_after_pct
FROM (VALUES ('regional'), ('world')) AS corpora(corpus) LEFT JOIN ${infer_years} USING (corpus)
GROUP BY corpus
