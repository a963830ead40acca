SELECT snapshot_id, household_id, 'CDP - ' || counter AS investment_source,
    {day: snapshot_date} AS local_date, 'SGD' AS local_currency_market,
    {cents: {number: market_unit_price_sgd} * {number: quantity}} AS local_market,
    {number: base_sgd} AS sgd_base, {flag: is_redeemed} AS is_redeemed
FROM priced_holdings
WHERE local_date IS NOT NULL OR snapshot_date IS NULL
