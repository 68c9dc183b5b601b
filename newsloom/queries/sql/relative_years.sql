WITH texts AS (
    SELECT corpus, row_id, collected_year AS anchor,
           regexp_replace(' ' || lower(coalesce(description, title)) || ' ', '[\s\v\x{85}\pZ]+', ' ', 'g') AS text
    FROM ${all_articles}
), guesses AS (
    SELECT corpus, row_id,
           try_cast(regexp_extract(text, '(\d+) years? ago', 1) AS DOUBLE) AS n_years,
           try_cast(regexp_extract(text, '(\d+) months? ago', 1) AS DOUBLE) AS n_months,
           try_cast(regexp_extract(text, '(\d+) weeks? ago', 1) AS DOUBLE) AS n_weeks,
           CASE WHEN anchor IS NULL THEN NULL
                WHEN regexp_matches(text, '[^\pL\pN_]last year[^\pL\pN_]') THEN anchor - 1
                WHEN regexp_matches(text, '[^\pL\pN_]this year[^\pL\pN_]') THEN anchor
                WHEN regexp_matches(text, '[^\pL\pN_]next year[^\pL\pN_]') THEN anchor + 1
                WHEN n_years IS NOT NULL THEN anchor - n_years
                WHEN n_months >= 12 THEN anchor - floor(n_months / 12)
                WHEN n_weeks >= 52 THEN anchor - floor(n_weeks / 52)
                ELSE try_cast(regexp_extract(text, '[^\pL\pN_]in ((?:19|20)\d\d)[^\pL\pN_]', 1) AS INT)
           END AS guess
    FROM texts
)
SELECT corpus, row_id, CASE WHEN guess BETWEEN 1900 AND 2100 THEN guess::INT END AS relative_year FROM guesses
