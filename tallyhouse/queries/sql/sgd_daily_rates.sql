SELECT local_date, 1::BIGINT AS sgd, exchange_rate, currency
FROM all_daily_rates
WHERE reporting_currency = 'SGD'
