WITH checks AS ${link_verdicts},
failures AS (
    SELECT coalesce(status::VARCHAR, 'error') AS name, count(*) AS n FROM checks WHERE NOT passed GROUP BY ALL
)
SELECT 'total' AS section, 'checked' AS name, count(*) AS n_checks, NULL::INT AS rank FROM checks
UNION ALL SELECT 'total', 'ok', count(*), NULL FROM checks WHERE passed
UNION ALL SELECT 'total', 'broken', count(*), NULL FROM checks WHERE NOT passed
UNION ALL
SELECT 'failure', name, n, (row_number() OVER (ORDER BY n DESC, name))::INT AS rank FROM failures QUALIFY rank <= 20
