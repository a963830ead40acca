SELECT reporting_currency, local_date, currency AS local_currency, exchange_rate AS rate
FROM all_daily_rates
WHERE exchange_rate != 0
