SELECT household_id, investment_source AS source_name, max(sgd_market) AS current_value_sgd,
    max(cumulative_sgd_invm_gain_loss) AS investment_gain_loss,
    max(cumulative_sgd_fx_gain_loss) AS fx_gain_loss
FROM sgd_investment_balances
WHERE local_date = '2022-06-30'
GROUP BY ALL
