WITH examples AS ${encoder_examples},
classes AS (
    SELECT class, count(*) FILTER (correct) AS n_right, count(*) FILTER (label = class) AS support,
           n_right / greatest(1, count(*) FILTER (prediction = class)) AS p, n_right / greatest(1, support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM range(6) AS numbers(class) JOIN examples ON class IN (label, prediction)
    GROUP BY class
)
SELECT class::VARCHAR AS scope, p AS precision, r AS recall, f AS f1, support, NULL::DOUBLE AS accuracy FROM classes
UNION ALL
SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, sum(n_right) / sum(support)
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT, sum(n_right) / sum(support)
FROM classes HAVING count(*) > 0
