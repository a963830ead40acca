SELECT household_id, reporting_currency, local_date, {cents: fsum(balance)} AS net_worth,
    {cents: fsum(price_gain)} AS invm_gain_loss, {cents: fsum(fx_gain)} AS fx_gain_loss
FROM consolidated_balances
GROUP BY ALL
