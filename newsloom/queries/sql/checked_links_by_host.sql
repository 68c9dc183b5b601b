-- Each distinct URL with its host, its result and its number of articles.
SELECT url, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, status, ok, final_url, error, n_articles
FROM ${check_links} JOIN ${distinct_urls} USING (url)
