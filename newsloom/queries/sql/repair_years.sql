SELECT row_id, old_year, if(old_year BETWEEN 2010 AND 2030, old_year, guess) AS year,
       if(old_year BETWEEN 2010 AND 2030, 'existing', method) AS year_method
FROM ${year_guesses}
WHERE corpus = 'world'
