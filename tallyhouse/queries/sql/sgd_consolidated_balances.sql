SELECT * RENAME (
    reporting_currency AS sgd_currency, balance AS sgd_balance,
    price_gain AS sgd_invm_gain_loss, fx_gain AS sgd_fx_gain_loss
)
FROM consolidated_balances
WHERE reporting_currency = 'SGD'
