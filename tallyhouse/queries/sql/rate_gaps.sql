WITH days AS (
    SELECT *, count(nullif(exchange_rate, 0))
        OVER (PARTITION BY reporting_currency, currency ORDER BY local_date) AS usable_so_far
    FROM all_daily_rates
    WHERE reporting_currency IN ('SGD', 'EUR')
), gaps AS (
    SELECT reporting_currency, currency, min(local_date) AS first_date, max(local_date) AS last_date,
        count(*) AS n_days
    FROM days
    WHERE exchange_rate IS NULL OR exchange_rate = 0
    GROUP BY reporting_currency, currency, usable_so_far
)
SELECT gaps.*, count(entry_id) AS n_entries, count(DISTINCT household_id) AS n_households
FROM gaps LEFT JOIN ledger_entries ON local_currency = currency
    AND local_date BETWEEN first_date AND last_date AND local_amount IS NOT NULL
GROUP BY ALL
