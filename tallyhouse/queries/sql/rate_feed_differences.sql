WITH sheet AS (
    SELECT local_date, currency, avg(exchange_rate) AS sheet_rate FROM sheet_rates_long GROUP BY ALL
)
SELECT local_date, currency, exchange_rate AS feed_rate, sheet_rate,
    sheet_rate / nullif(feed_rate, 0) AS ratio,
    CASE
        WHEN feed_rate IS NULL OR feed_rate = 0 THEN 'no_feed'
        WHEN sheet_rate IS NULL THEN 'no_sheet'
        WHEN ratio < 0.99 OR ratio > 1.01 THEN 'differs'
        ELSE 'agrees'
    END AS status
FROM sgd_daily_rates LEFT JOIN sheet USING (local_date, currency)
