WITH texts AS (
    SELECT unnest(['description', 'title']) AS candidate, unnest([description, title]) AS value
    FROM world_articles WHERE label BETWEEN 0 AND 5
), measures AS (
    SELECT candidate, count(value) AS n,
           avg(regexp_matches(coalesce(value, ''), '^(https?://|www\.)')::INT) AS url_share,
           avg(length(coalesce(value, ''))) AS mean_length, median(length(coalesce(value, ''))) AS median_length
    FROM texts GROUP BY candidate
)
SELECT candidate, candidate IN ('description', 'title') AS present, coalesce(n, 0) AS n_values,
       coalesce(preference = min(preference) FILTER (n > 0) OVER (), false) AS chosen,
       url_share, url_share > 0.8 AS rejected, mean_length, median_length
FROM (VALUES ('combined_text', 1), ('processed_text', 2), ('text', 3), ('description', 4), ('title', 5), ('content', 6))
    AS candidates(candidate, preference)
LEFT JOIN measures USING (candidate)
