-- The consolidated balances in SGD and in EUR.
SELECT *, isodow(local_date) AS day_of_week_iso, local_date = max(local_date) OVER () AS is_latest_date
FROM (
    SELECT household_id, if(bank_source LIKE '%cc', 'credit-card', 'cash') AS account_type,
        local_date, bank_source AS source_name, local_currency, local_balance, reporting_currency,
        amount AS balance, 0::DOUBLE AS price_gain, fx_gain_loss AS fx_gain
    FROM cash_balances
    UNION ALL
    SELECT household_id, 'investment', local_date, investment_source, local_currency_market,
        local_market, reporting_currency, market, price_gain, fx_gain
    FROM investment_balances
)
