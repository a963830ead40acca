SELECT * RENAME (
    reporting_currency AS eur_currency_market, market AS eur_market,
    price_gain AS cumulative_eur_invm_gain_loss, fx_gain AS cumulative_eur_fx_gain_loss
)
FROM investment_balances
WHERE reporting_currency = 'EUR'
