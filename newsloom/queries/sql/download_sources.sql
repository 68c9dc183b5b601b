WITH requests AS (
    SELECT 'search' AS source, concat_ws('|', country, topic, start_stamp) AS request, 1 AS allowed FROM ${request_grid}
    UNION ALL
    SELECT 'feed', name, 3 FROM collector_settings WHERE kind = 'feed'
), replies AS (
    SELECT 'search' AS source, concat_ws('|', country, topic, strftime(month_start, '%Y%m%d000000')) AS request,
           response_id AS id, status, status = 200 AS good, body
    FROM search_responses
    UNION
    SELECT 'feed', feed_name, fetch_id, status, status < 400, body FROM feed_fetches
), played AS (
    SELECT source, request, list(status ORDER BY id) AS statuses, list(good ORDER BY id) AS outcomes,
           list(body ORDER BY id) AS bodies, least(list_position(outcomes, true), any_value(allowed)) AS attempts
    FROM requests LEFT JOIN replies USING (source, request)
    GROUP BY source, request
)
SELECT source, request, attempts, coalesce(outcomes[attempts], false) AS ok, statuses[attempts] AS status,
       CASE WHEN ok THEN bodies[attempts] END AS body
FROM played
