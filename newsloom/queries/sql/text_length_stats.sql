SELECT label, count(*) AS n_texts, avg(length(coalesce(text, ''))) AS mean_length,
       median(length(coalesce(text, ''))) AS median_length
FROM manual_labels
WHERE label BETWEEN 0 AND 5
GROUP BY label
