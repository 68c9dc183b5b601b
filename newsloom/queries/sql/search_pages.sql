-- Each distinct search response with its list of articles, null if it failed or is broken.
SELECT *,
       CASE WHEN status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body, '$.articles') = 'ARRAY' THEN json_extract(body, '$.articles[*]') END
       END AS articles
FROM (SELECT DISTINCT * FROM search_responses)
