SELECT row_id, label, score FROM ${own_keyword_scores} WHERE corpus = 'regional'
