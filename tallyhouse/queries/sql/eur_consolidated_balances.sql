SELECT * RENAME (
    reporting_currency AS eur_currency, balance AS eur_balance,
    price_gain AS eur_invm_gain_loss, fx_gain AS eur_fx_gain_loss
)
FROM consolidated_balances
WHERE reporting_currency = 'EUR'
