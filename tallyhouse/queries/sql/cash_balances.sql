-- The daily cash balances in SGD and in EUR.
WITH totals AS (
    SELECT translated_currency AS reporting_currency, household_id, bank_source, local_currency,
        local_date AS since, fsum(fsum(local_amount)) OVER w AS balance,
        fsum(fsum(translated_amount)) OVER w AS historical
    FROM stacked_transactions
    GROUP BY translated_currency, household_id, bank_source, local_currency, local_date
    WINDOW w AS (
        PARTITION BY translated_currency, household_id, bank_source, local_currency
        ORDER BY local_date NULLS LAST
    )
), days AS (
    SELECT *, unnest((SELECT list(local_date) FROM calendar_days)) AS local_date
    FROM (SELECT DISTINCT reporting_currency, household_id, bank_source, local_currency FROM totals)
), rated AS (
    SELECT days.*, if(local_currency = reporting_currency, 1, rate) AS divisor
    FROM days LEFT JOIN usable_rates USING (reporting_currency, local_date, local_currency)
)
SELECT r.* EXCLUDE (divisor), {cents: balance} AS local_balance, 1 / divisor AS exchange_rate,
    {cents: balance / divisor} AS amount, {cents: historical} AS spot_rate,
    {cents: coalesce(amount, 0) - coalesce(spot_rate, 0)} AS fx_gain_loss
FROM rated AS r
ASOF LEFT JOIN totals AS t ON r.reporting_currency = t.reporting_currency
    AND r.household_id = t.household_id AND r.bank_source = t.bank_source
    AND r.local_currency IS NOT DISTINCT FROM t.local_currency AND r.local_date >= t.since
