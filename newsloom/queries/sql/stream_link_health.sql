SELECT lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host, count(*) AS n_checked,
       count(*) FILTER (passed) AS n_ok, count(*) FILTER (NOT passed) AS n_broken,
       count(*) FILTER (error = 'timeout') AS n_timeouts, avg(elapsed) FILTER (isfinite(elapsed)) AS mean_elapsed
FROM ${link_verdicts}
GROUP BY host
