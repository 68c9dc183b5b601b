WITH trimmed AS (
    SELECT corpus, row_id, regexp_replace(published, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS text
    FROM ${all_articles}
), parts AS (
    SELECT *,
           regexp_extract(text, ':\d\d(?:\.\d+)? ?([+-])(\d\d):?(\d\d)$', ['sign', 'hours', 'minutes']) AS shift,
           regexp_replace(regexp_replace(text, '^[A-Za-z]{3}, ', ''),
                          '(:\d\d(?:\.\d+)?)(Z| GMT| [+-]\d{4}|[+-]\d\d:\d\d)$', '\1') AS clock_time
    FROM trimmed
)
SELECT corpus, row_id,
       (CASE WHEN regexp_matches(clock_time, '\d{4}') THEN try_strptime(clock_time, [
                '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S.%f',
                '%Y%m%dT%H%M%SZ', '%d %b %Y %H:%M:%S', '%d %B %Y %H:%M:%S', '%m/%d/%Y', '%d/%m/%Y',
                '%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%d %b %Y', '%Y-%m', '%Y'
            ]) END
        - to_minutes(if(shift.sign = '-', -1, 1)
                     * coalesce(60 * try_cast(shift.hours AS INT) + try_cast(shift.minutes AS INT), 0))
       ) AT TIME ZONE 'UTC' AS published_ts
FROM parts
