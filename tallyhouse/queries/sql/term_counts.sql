-- How often each word and word pair occurs in each training description.
WITH words AS (
    SELECT entry_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(description, '[\pL\pN_][\pL\pN_]+') AS found FROM training_set)
)
SELECT entry_id, term, count(*) AS term_count
FROM (
    SELECT entry_id, word AS term FROM words
    UNION ALL
    SELECT entry_id, word || ' ' || lead(word) OVER (PARTITION BY entry_id ORDER BY place) FROM words
)
WHERE term IS NOT NULL
GROUP BY ALL
