SELECT * RENAME (
    reporting_currency AS sgd_currency_market, change_market AS change_sgd_market,
    change_price_gain AS change_sgd_invm_gain_loss, change_fx_gain AS change_sgd_fx_gain_loss
)
FROM position_movements
WHERE reporting_currency = 'SGD'
