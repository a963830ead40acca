WITH rates AS (
    SELECT local_date, avg(sgd_per_unit) FILTER (currency = 'HKD') AS hkd,
        avg(sgd_per_unit) FILTER (currency = 'USD') AS usd
    FROM rate_sheet_cells
    GROUP BY local_date
), weighted AS (
    SELECT *, coalesce({number: base_hkd}, 0) * hkd AS hkd_weight,
        coalesce({number: base_usd}, 0) * usd AS usd_weight
    FROM (SELECT *, {day: snapshot_date} AS local_date FROM dual_holdings)
    LEFT JOIN rates USING (local_date)
    WHERE local_date >= '2021-03-12'
)
SELECT snapshot_id, household_id, investment AS investment_source, local_date,
    'HKD' AS local_currency_market, {number: market_hkd} AS local_market,
    {number: base_hkd} AS hkd_base, 0::DOUBLE AS usd_base,
    {number: base_sgd} * hkd_weight / nullif(hkd_weight + usd_weight, 0) AS sgd_base,
    {flag: is_redeemed} AS is_redeemed
FROM weighted
UNION ALL
SELECT snapshot_id, household_id, investment, local_date, 'USD', {number: market_usd}, 0,
    {number: base_usd}, {number: base_sgd} * usd_weight / nullif(hkd_weight + usd_weight, 0),
    {flag: is_redeemed}
FROM weighted
