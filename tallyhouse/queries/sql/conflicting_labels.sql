WITH votes AS (
    SELECT description, category, count(*) AS n FROM training_set GROUP BY ALL
)
SELECT description, sum(n)::BIGINT AS n_entries, count(*) AS n_categories,
    first(category ORDER BY n DESC, category) AS top_category, max(n) AS n_top,
    n_top / n_entries AS agreement
FROM votes
GROUP BY description
HAVING n_categories > 1
