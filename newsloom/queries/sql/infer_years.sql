SELECT corpus, row_id, coalesce(old_year, guess) AS year, if(old_year IS NULL, method, 'existing') AS year_method
FROM ${year_guesses}
