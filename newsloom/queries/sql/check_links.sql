WITH RECURSIVE urls AS ${distinct_urls},
walk(url, here, hops) AS (
    SELECT url, url, 0 FROM urls
    UNION ALL
    SELECT walk.url, reply.location, hops + 1
    FROM walk JOIN url_replies AS reply ON reply.url = here
    WHERE reply.location IS NOT NULL AND hops <= 30
), ends AS (
    SELECT url, arg_max(here, hops) AS here, max(hops) AS hops FROM walk GROUP BY url
), asked AS (
    SELECT urls.*, here, head_status, get_status,
           CASE WHEN regexp_full_match(urls.url, '[\s\v\x{85}\pZ]*') THEN 'empty_url'
                WHEN hops > 30 THEN 'too_many_redirects'
                WHEN head_error IS NOT NULL THEN head_error
                WHEN head_status IS NULL THEN 'connection_error' END AS head_failure,
           coalesce(get_error, CASE WHEN get_status IS NULL THEN 'connection_error' END) AS get_failure
    FROM urls JOIN ends USING (url) LEFT JOIN url_replies AS reply ON reply.url = here
)
SELECT url, first_row_id,
       CASE WHEN head_failure IS NOT NULL THEN NULL
            WHEN head_status < 400 OR get_failure IS NOT NULL THEN head_status
            ELSE get_status END AS status,
       coalesce(status < 400, false) AS ok,
       CASE WHEN status IS NOT NULL THEN here END AS final_url,
       coalesce(head_failure, CASE WHEN head_status >= 400 THEN get_failure END) AS error,
       CASE WHEN ok THEN n_articles ELSE 0 END AS n_kept
FROM asked
