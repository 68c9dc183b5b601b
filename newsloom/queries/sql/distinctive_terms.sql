WITH counts AS (
    SELECT term, sum(if(scope = 'regional', n, 0))::BIGINT AS n_regional,
           sum(if(scope = 'world', n, 0))::BIGINT AS n_world
    FROM ${exact_term_totals} GROUP BY term
), totals AS (
    SELECT *, sum(n_regional) OVER () AS all_regional, sum(n_world) OVER () AS all_world FROM counts
)
SELECT term, n_regional, n_world,
       1e6 * n_regional / nullif(all_regional, 0) AS regional_per_million,
       1e6 * n_world / nullif(all_world, 0) AS world_per_million,
       ln(((n_regional + 0.5) / (all_regional - n_regional + 0.5)) / ((n_world + 0.5) / (all_world - n_world + 0.5)))
           AS log_odds_ratio,
       log_odds_ratio / sqrt(1 / (n_regional + 0.5) + 1 / (n_world + 0.5)) AS z_score
FROM totals
WHERE 10000 * n_regional >= greatest(all_regional, 1) OR 10000 * n_world >= greatest(all_world, 1)
