WITH examples AS (
    SELECT 'manual' AS origin, label FROM manual_labels WHERE label BETWEEN 0 AND 5
    UNION ALL
    SELECT 'keyword', first(label ORDER BY score DESC, label) FROM ${keyword_scores}
    GROUP BY row_id HAVING max(score) > 0 AND 2 * max(score) >= sum(score)
), counts AS (
    SELECT origin, label, count(*) AS n FROM examples GROUP BY CUBE (origin, label) HAVING count(*) > 0
)
SELECT coalesce(counts.origin, 'all') AS origin, coalesce(counts.label::VARCHAR, 'all') AS label, n AS n_examples,
       100 * n / (SELECT count(*) FROM examples) AS pct,
       CASE WHEN counts.origin IS NULL AND counts.label IS NOT NULL
            THEN (SELECT count(*) / count(DISTINCT label) FROM examples) / n END AS class_weight
FROM counts
