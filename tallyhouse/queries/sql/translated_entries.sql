-- Every ledger entry in each of the eight currencies, with its category hierarchy.
WITH asked AS (
    SELECT *, unnest(['CHF', 'EUR', 'GBP', 'HKD', 'HUF', 'MYR', 'SGD', 'USD']) AS reporting_currency
    FROM ledger_entries LEFT JOIN category_dimension USING (category)
)
SELECT asked.*, 1 / if(local_currency = reporting_currency, 1, rate) AS exchange_rate,
    local_amount / if(local_currency = reporting_currency, 1, rate) AS amount
FROM asked LEFT JOIN usable_rates USING (reporting_currency, local_date, local_currency)
