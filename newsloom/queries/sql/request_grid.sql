WITH covered AS (
    SELECT unnest(try_cast(CASE WHEN json_valid(value) THEN value -> '$.covered_pairs' END AS VARCHAR[][])) AS pair
    FROM collector_settings WHERE kind = 'state' AND name = 'search'
), targets AS (
    SELECT name AS country, unnest((SELECT list(name) FROM collector_settings WHERE kind = 'topic')) AS topic
    FROM collector_settings WHERE kind = 'country'
), requests AS (
    SELECT *, unnest(generate_series(DATE '2015-11-01', DATE '2025-11-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM targets
)
SELECT country, topic, month_start, country || ' ' || topic AS query,
       strftime(month_start, '%Y%m%d000000') AS start_stamp,
       strftime(least(last_day(month_start), DATE '2025-11-20'), '%Y%m%d235959') AS end_stamp,
       250 AS max_records,
       NOT EXISTS (SELECT 1 FROM covered WHERE pair = [country, topic]) AS pending
FROM requests
