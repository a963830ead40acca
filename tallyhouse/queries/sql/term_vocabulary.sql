SELECT term, count(*) AS doc_freq,
    ln((1 + (SELECT count(*) FROM training_set)) / (1 + count(*))) + 1 AS idf
FROM term_counts
GROUP BY term
HAVING count(*) BETWEEN 2 AND 0.95 * (SELECT count(*) FROM training_set)
