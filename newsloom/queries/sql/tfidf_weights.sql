WITH words AS (
    SELECT row_id, regexp_extract_all(lower(concat(title, ' ', description)), '[\pL\pN_]{2,}') AS own
    FROM world_articles
), counts AS (
    SELECT row_id, term, count(*)::INT AS tf
    FROM (SELECT row_id, unnest(own || [own[i] || ' ' || own[i + 1] FOR i IN range(1, len(own))]) AS term FROM words)
    GROUP BY row_id, term
), vocabulary AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term
    HAVING df >= 2 AND 5 * df <= 4 * (SELECT count(*) FROM words)
    ORDER BY sum(tf) DESC, term LIMIT 10000
), raw AS (
    SELECT *, (1 + ln(tf)) * (1 + ln((1 + (SELECT count(*) FROM words)) / (1 + df))) AS value
    FROM counts JOIN vocabulary USING (term)
)
SELECT row_id, term, tf, df, value / sqrt(sum(value * value) OVER (PARTITION BY row_id)) AS weight FROM raw
