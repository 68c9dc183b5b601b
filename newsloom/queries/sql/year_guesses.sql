-- Every article with the year that it would get if it had none stored.
WITH evidence AS (
    SELECT *, year(published_ts AT TIME ZONE 'UTC') AS date_year
    FROM ${all_articles}
    JOIN ${parse_dates} USING (corpus, row_id)
    JOIN ${relative_years} USING (corpus, row_id)
    LEFT JOIN ${source_median_year} USING (corpus, source)
)
SELECT corpus, row_id, year AS old_year,
       CASE WHEN date_year BETWEEN 1900 AND 2100 THEN 'date'
            WHEN relative_year IS NOT NULL THEN 'relative'
            WHEN source_year IS NOT NULL THEN 'source_median'
            WHEN collected_year BETWEEN 1900 AND 2100 THEN 'collected'
            ELSE 'none' END AS method,
       CASE method WHEN 'date' THEN date_year WHEN 'relative' THEN relative_year
                   WHEN 'source_median' THEN source_year WHEN 'collected' THEN collected_year END::INT AS guess
FROM evidence
