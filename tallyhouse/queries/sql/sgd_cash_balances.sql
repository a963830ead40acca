SELECT household_id, local_date, bank_source, local_currency, reporting_currency AS sgd_currency,
    local_balance, exchange_rate, amount AS sgd_amount, spot_rate AS sgd_spot_rate,
    fx_gain_loss AS sgd_fx_gain_loss
FROM cash_balances
WHERE reporting_currency = 'SGD'
