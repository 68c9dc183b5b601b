WITH texts AS (
    SELECT corpus, row_id, coalesce(source, '') AS source,
           regexp_replace(published, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS text
    FROM ${all_articles}
), readings AS (
    SELECT *, regexp_full_match(text, '\d\d?[/.-]\d\d?[/.-]\d{4}') AS is_numeric,
           CASE WHEN is_numeric THEN try_strptime(text, ['%d/%m/%Y', '%d.%m.%Y', '%d-%m-%Y']) END AS by_day,
           CASE WHEN is_numeric THEN try_strptime(text, ['%m/%d/%Y', '%m.%d.%Y', '%m-%d-%Y']) END AS by_month,
           CASE WHEN regexp_matches(text, '^\d{4}[/.]') THEN try_strptime(text, ['%Y/%m/%d', '%Y.%m.%d'])
                WHEN regexp_matches(text, ' \d{4}$') THEN try_strptime(
                    regexp_replace(text, '(\d)(st|nd|rd|th)', '\1', 'i'),
                    ['%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%d %b %Y']) END AS free_form
    FROM texts
)
SELECT corpus, row_id, source,
       count(*) FILTER (by_day IS NOT NULL AND by_month IS NULL) OVER own AS day_votes,
       count(*) FILTER (by_month IS NOT NULL AND by_day IS NULL) OVER own AS month_votes,
       if(day_votes > month_votes, 'day_first', 'month_first') AS date_order,
       coalesce(coalesce(if(day_votes > month_votes, by_day, by_month), by_day, by_month, free_form) AT TIME ZONE 'UTC',
                listed.published_ts) AS published_ts
FROM readings JOIN ${parse_dates} AS listed USING (corpus, row_id)
WINDOW own AS (PARTITION BY corpus, source)
