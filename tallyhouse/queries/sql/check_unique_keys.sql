SELECT key_kind, key_value, count(*) AS n_records
FROM (
    SELECT 'category' AS key_kind, category AS key_value FROM categories
    UNION ALL
    SELECT 'quote', quote_date || '|' || target_currency FROM eur_quotes
    UNION ALL
    SELECT 'snapshot',
        household_id || '|' || local_date || '|' || local_currency_market || '|' || investment_source
    FROM valued_positions
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
