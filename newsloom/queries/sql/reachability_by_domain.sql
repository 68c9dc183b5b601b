WITH verdicts AS (SELECT url, bool_or(passed) AS passed FROM ${link_verdicts} GROUP BY url)
SELECT domain, count(*) AS n_articles, count(DISTINCT url) AS n_urls,
       count(*) FILTER (passed) AS n_reachable, count(*) FILTER (NOT passed) AS n_broken,
       count(*) FILTER (passed IS NULL) AS n_unchecked, 100 * n_reachable / n_articles AS reachable_pct
FROM regional_articles LEFT JOIN verdicts USING (url)
WHERE domain IS NOT NULL
GROUP BY domain
