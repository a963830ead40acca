SELECT household_id, investment_source, local_currency_market, sheet, snapshot_id, local_date,
    is_redeemed, {cents: sgd_market} AS sgd_market, {cents: sgd_base} AS sgd_base,
    {cents: sgd_invm_gain_loss} AS sgd_invm_gain_loss, {cents: sgd_fx_gain_loss} AS sgd_fx_gain_loss
FROM valued_positions
WHERE local_date <= '2022-06-30'
QUALIFY row_number() OVER (
    PARTITION BY household_id, investment_source, local_currency_market
    ORDER BY local_date DESC, sheet DESC, snapshot_id DESC
) = 1
