-- The daily rates against each of the eight currencies.
WITH per_euro AS (
    SELECT local_date, currency, exchange_rate FROM eur_daily_rates
    UNION
    SELECT local_date, 'EUR', 1 FROM eur_daily_rates
), crossed AS (
    SELECT base.currency AS reporting_currency, local_date, other.currency,
        other.exchange_rate / nullif(base.exchange_rate, 0) AS rate
    FROM per_euro AS base JOIN per_euro AS other USING (local_date)
    WHERE base.currency != other.currency
)
SELECT reporting_currency, local_date, currency,
    CASE WHEN reporting_currency = 'EUR' THEN rate ELSE coalesce(
        rate, lag(rate, 1) OVER w, lag(rate, 2) OVER w, lag(rate, 3) OVER w,
        lag(rate, 4) OVER w, lag(rate, 5) OVER w
    ) END AS exchange_rate
FROM crossed
WINDOW w AS (PARTITION BY reporting_currency, currency ORDER BY local_date)
