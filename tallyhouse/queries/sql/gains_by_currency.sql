WITH latest AS (
    SELECT * FROM valued_positions
    WHERE local_date <= '2022-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY household_id, investment_source, local_currency_market
        ORDER BY local_date DESC, sheet DESC, snapshot_id DESC
    ) = 1
)
SELECT l.household_id, l.local_currency_market, is_redeemed, count(*) AS n_positions,
    {cents: fsum(b.sgd_market)} AS sgd_market, {cents: fsum(coalesce(l.sgd_base, 0))} AS sgd_base,
    {cents: fsum(cumulative_sgd_invm_gain_loss)} AS sgd_invm_gain_loss,
    {cents: fsum(cumulative_sgd_fx_gain_loss)} AS sgd_fx_gain_loss
FROM latest AS l
JOIN sgd_investment_balances AS b ON b.household_id = l.household_id
    AND b.investment_source IS NOT DISTINCT FROM l.investment_source
    AND b.local_currency_market = l.local_currency_market
WHERE b.local_date = '2022-06-30'
GROUP BY ALL
