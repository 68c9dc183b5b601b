WITH ranged AS (
    SELECT confidence, min(confidence) OVER () AS lowest, max(confidence) OVER () AS highest,
           lowest - if(lowest = highest, 0.5, 0) AS lo, highest + if(lowest = highest, 0.5, 0) AS hi
    FROM ${stored_predictions}
), counts AS (
    SELECT least(49, floor((confidence - lo) / (hi - lo) * 50))::INT AS bin, count(*) AS n FROM ranged GROUP BY 1
), bins AS (
    SELECT lo, hi, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (bin)
