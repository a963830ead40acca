WITH parts AS (
    SELECT household_id, local_date, sgd_amount AS worth, sgd_spot_rate AS paid_in,
        sgd_fx_gain_loss AS cash_fx, 0 AS market, 0 AS price, 0 AS fx
    FROM sgd_cash_balances
    UNION ALL
    SELECT household_id, local_date, sgd_market, 0, 0, sgd_market, cumulative_sgd_invm_gain_loss,
        cumulative_sgd_fx_gain_loss
    FROM sgd_investment_balances
), levels AS (
    SELECT household_id, local_date, coalesce(fsum(COLUMNS(* EXCLUDE (household_id, local_date))), 0)
    FROM parts
    WHERE local_date = last_day(local_date)
    GROUP BY household_id, local_date
)
SELECT n.household_id, n.local_date AS month_end, {cents: o.worth} AS opening,
    {cents: n.paid_in - o.paid_in} AS cash_flow, {cents: n.cash_fx - o.cash_fx} AS cash_fx_gain,
    {cents: (n.market - o.market) - (n.price - o.price) - (n.fx - o.fx)} AS net_invested,
    {cents: n.price - o.price} AS price_gain, {cents: n.fx - o.fx} AS investment_fx_gain,
    {cents: n.worth} AS closing
FROM levels AS n
JOIN levels AS o ON o.household_id = n.household_id AND last_day(o.local_date + 1) = n.local_date
