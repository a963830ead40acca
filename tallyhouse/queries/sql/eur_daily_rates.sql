WITH quotes AS (
    SELECT quote_date, target_currency AS currency, avg(amount) AS rate
    FROM eur_quotes
    WHERE quote_date < '2022-07-01' AND amount IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT local_date, unnest(['CHF', 'GBP', 'HKD', 'HUF', 'MYR', 'SGD', 'USD']) AS currency
    FROM calendar_days
), filled AS (
    SELECT local_date, 1::BIGINT AS eur, arg_min(rate, quote_date) AS exchange_rate, w.currency
    FROM wanted AS w
    LEFT JOIN quotes AS q ON q.currency = w.currency AND quote_date - local_date BETWEEN 0 AND 4
    GROUP BY local_date, w.currency
)
SELECT * FROM filled
UNION ALL
SELECT * REPLACE (DATE '2022-07-01' AS local_date) FROM filled WHERE filled.local_date = '2022-06-30'
