SELECT entry_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY entry_id)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * idf AS raw FROM term_counts JOIN term_vocabulary USING (term))
