-- The movements in SGD and in EUR.
WITH levels AS (
    SELECT *, 'SGD' AS reporting_currency, sgd_market AS market, sgd_invm_gain_loss AS price_gain,
        sgd_fx_gain_loss AS fx_gain
    FROM valued_positions
    UNION ALL
    SELECT v.*, 'EUR', {cents: sgd_market / rate}, {cents: sgd_invm_gain_loss / rate},
        {cents: sgd_fx_gain_loss / rate}
    FROM valued_positions AS v
    LEFT JOIN usable_rates AS r
        ON r.local_date = v.local_date AND reporting_currency = 'EUR' AND local_currency = 'SGD'
)
SELECT sheet, snapshot_id, household_id, investment_source, local_date, local_currency_market,
    reporting_currency,
    {cents: coalesce(local_market, 0) - coalesce(lag(local_market) OVER w, 0)} AS change_local_market,
    {cents: coalesce(market, 0) - coalesce(lag(market) OVER w, 0)} AS change_market,
    if(is_redeemed, 0, {cents: coalesce(price_gain, 0) - coalesce(lag(price_gain) OVER w, 0)})
        AS change_price_gain,
    if(is_redeemed, 0, {cents: coalesce(fx_gain, 0) - coalesce(lag(fx_gain) OVER w, 0)})
        AS change_fx_gain
FROM levels
WINDOW w AS (
    PARTITION BY reporting_currency, household_id, investment_source, local_currency_market
    ORDER BY local_date NULLS FIRST, sheet, snapshot_id
)
