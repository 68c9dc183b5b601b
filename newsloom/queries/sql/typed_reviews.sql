-- The review lines with their typed entries read as class numbers, null where invalid.
SELECT *,
       try_cast(regexp_extract(corrected_topic, '^[\s\v\x{85}\pZ]*([0-5])(\.\d+)?[\s\v\x{85}\pZ]*$', 1) AS INT)
           AS correction,
       try_cast(regexp_extract(manual_label, '^[\s\v\x{85}\pZ]*([0-5])(\.\d+)?[\s\v\x{85}\pZ]*$', 1) AS INT)
           AS verdict
FROM reviews
