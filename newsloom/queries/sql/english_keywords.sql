-- Each topic with its usable English keywords.
SELECT label::INT AS label, label_name,
       [entry.keyword FOR entry IN keywords IF entry.lang = 'en' AND entry.keyword <> ''] AS words
FROM topics
