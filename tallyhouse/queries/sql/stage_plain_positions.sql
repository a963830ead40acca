SELECT 'sgd_holdings' AS sheet, snapshot_id, household_id, investment AS investment_source,
    {day: snapshot_date} AS local_date, 'SGD' AS local_currency_market,
    {number: market_sgd} AS local_market, NULL::DOUBLE AS usd_base, {number: base_sgd} AS sgd_base,
    {flag: is_redeemed} AS is_redeemed
FROM sgd_holdings
WHERE local_date IS NOT NULL
UNION ALL
SELECT 'usd_holdings', snapshot_id, household_id, investment, {day: snapshot_date} AS local_date,
    'USD', {number: market_usd}, {number: base_usd}, {number: base_sgd}, NULL
FROM usd_holdings
WHERE local_date IS NOT NULL OR snapshot_date IS NULL
