-- The daily investment balances in SGD and in EUR.
WITH totals AS (
    SELECT DISTINCT reporting_currency, household_id, investment_source, local_currency_market,
        local_date AS since, {cents: fsum(change_local_market) OVER w} AS local_market,
        {cents: fsum(change_market) OVER w} AS market,
        {cents: fsum(change_price_gain) OVER w} AS price_gain,
        {cents: fsum(change_fx_gain) OVER w} AS fx_gain
    FROM position_movements
    WINDOW w AS (
        PARTITION BY reporting_currency, household_id, investment_source, local_currency_market
        ORDER BY local_date NULLS LAST
    )
), days AS (
    SELECT household_id, unnest((SELECT list(local_date) FROM calendar_days)) AS local_date,
        investment_source, local_currency_market, reporting_currency
    FROM (
        SELECT DISTINCT reporting_currency, household_id, investment_source, local_currency_market
        FROM totals
    )
)
SELECT d.*, local_market, market, price_gain, fx_gain
FROM days AS d
ASOF LEFT JOIN totals AS t ON d.reporting_currency = t.reporting_currency
    AND d.household_id = t.household_id AND d.local_currency_market = t.local_currency_market
    AND d.investment_source IS NOT DISTINCT FROM t.investment_source AND d.local_date >= t.since
