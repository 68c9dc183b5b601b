WITH cells AS (
    SELECT count(*) AS cell_size FROM regional_articles
    WHERE source = 'search' AND country IS NOT NULL AND topic IS NOT NULL AND year IS NOT NULL
    GROUP BY country, topic, year
)
SELECT cell_size, count(*) AS n_cells,
       (SELECT count(*) FROM cells) AS total_cells,
       (SELECT avg(cell_size) FROM cells) AS mean_size,
       (SELECT median(cell_size) FROM cells) AS median_size,
       (SELECT min(cell_size) FROM cells) AS min_size,
       (SELECT max(cell_size) FROM cells) AS max_size,
       (SELECT 100 * avg((cell_size = 12)::INT) FROM cells) AS on_target_pct
FROM cells
GROUP BY cell_size
