SELECT layout, category AS unrecognised_category, count(*) AS occurrences
FROM statement_cells ANTI JOIN categories USING (category)
WHERE category IS NOT NULL
GROUP BY ALL
