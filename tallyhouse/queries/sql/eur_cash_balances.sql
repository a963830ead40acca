SELECT household_id, local_date, bank_source, local_currency, reporting_currency AS eur_currency,
    local_balance, exchange_rate, amount AS eur_amount, spot_rate AS eur_spot_rate,
    fx_gain_loss AS eur_fx_gain_loss
FROM cash_balances
WHERE reporting_currency = 'EUR'
