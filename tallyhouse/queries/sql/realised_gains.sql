SELECT sheet, snapshot_id, local_currency_market, household_id, investment_source,
    local_date AS redeemed_on, lag(local_date) OVER w AS last_open_date,
    {cents: lag(v.sgd_market) OVER w} AS sgd_market, {cents: lag(v.sgd_base) OVER w} AS sgd_base,
    {cents: lag(v.sgd_invm_gain_loss) OVER w} AS sgd_invm_gain_loss,
    {cents: lag(v.sgd_fx_gain_loss) OVER w} AS sgd_fx_gain_loss
FROM valued_positions AS v
WHERE local_date IS NOT NULL
WINDOW w AS (
    PARTITION BY household_id, investment_source, local_currency_market
    ORDER BY local_date, sheet, snapshot_id
)
QUALIFY is_redeemed AND NOT lag(is_redeemed) OVER w
