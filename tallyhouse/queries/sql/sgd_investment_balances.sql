SELECT * RENAME (
    reporting_currency AS sgd_currency_market, market AS sgd_market,
    price_gain AS cumulative_sgd_invm_gain_loss, fx_gain AS cumulative_sgd_fx_gain_loss
)
FROM investment_balances
WHERE reporting_currency = 'SGD'
