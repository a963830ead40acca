WITH checks AS (
    SELECT unnest(['date_format', 'not_null', 'relationship']) AS check_name, target
    FROM (SELECT unnest(['b02', 'b04', 'b05', 'b16', 'b22', 'b23']) AS target)
    UNION ALL SELECT 'not_null', unnest(['local_amount', 'sgd_amount', 'eur_amount'])
    UNION ALL SELECT 'unique', 'category'
), violations AS (
    SELECT 'date_format' AS check_name, layout AS target, actual_value AS value FROM check_date_formats
    UNION ALL SELECT 'relationship', layout, unrecognised_category FROM check_unknown_categories
    UNION ALL SELECT 'not_null', layout, NULL FROM statement_cells WHERE category IS NULL
    UNION ALL SELECT 'not_null', 'local_amount', NULL FROM ledger_entries WHERE local_amount IS NULL
    UNION ALL SELECT 'not_null', lower(translated_currency) || '_amount', NULL
        FROM stacked_transactions WHERE translated_amount IS NULL
    UNION ALL SELECT 'unique', 'category', category
        FROM categories GROUP BY category HAVING count(category) > 1
)
SELECT c.check_name, c.target, count(v.target) AS n_violations, count(v.target) = 0 AS passed,
    CASE WHEN count(value) > 0 THEN array_to_string(list_sort(list(DISTINCT value))[:20], '|') END
        AS samples
FROM checks AS c LEFT JOIN violations AS v ON v.check_name = c.check_name AND v.target = c.target
GROUP BY c.check_name, c.target
