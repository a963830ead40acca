WITH ledger_entries AS (
    SELECT row_id AS entry_id, * FROM build_ledger
), counts AS (
    SELECT household_id, translated_currency AS reporting_currency, count(*) AS n_all,
        count(translated_amount) AS n_translated
    FROM ({whole: stacked_transactions})
    GROUP BY ALL
)
SELECT household_id, reporting_currency, coalesce(n_all, 0) AS n_transactions,
    coalesce(n_all - n_translated, 0) AS n_untranslated, count(*) AS n_balance_rows,
    {cents: fsum(balance) FILTER (is_latest_date)} AS net_worth,
    {cents: fsum(price_gain) FILTER (is_latest_date)} AS invm_gain_loss,
    {cents: fsum(fx_gain) FILTER (is_latest_date)} AS fx_gain_loss
FROM ({whole: consolidated_balances}) LEFT JOIN counts USING (household_id, reporting_currency)
GROUP BY ALL
