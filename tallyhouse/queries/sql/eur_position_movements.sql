SELECT * RENAME (
    reporting_currency AS eur_currency_market, change_market AS change_eur_market,
    change_price_gain AS change_eur_invm_gain_loss, change_fx_gain AS change_eur_fx_gain_loss
)
FROM position_movements
WHERE reporting_currency = 'EUR'
