WITH ledger_entries AS (FROM main.ledger_entries WHERE loaded_at::DATE <= '2022-07-01'),
    sgd_holdings AS (FROM main.sgd_holdings WHERE loaded_at::DATE <= '2022-07-01'),
    usd_holdings AS (FROM main.usd_holdings WHERE loaded_at::DATE <= '2022-07-01'),
    priced_holdings AS (FROM main.priced_holdings WHERE loaded_at::DATE <= '2022-07-01'),
    lending_holdings AS (FROM main.lending_holdings WHERE loaded_at::DATE <= '2022-07-01'),
    dual_holdings AS (FROM main.dual_holdings WHERE loaded_at::DATE <= '2022-07-01')
SELECT * FROM ({whole: household_days})
