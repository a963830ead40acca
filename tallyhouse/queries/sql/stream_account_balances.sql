WITH counts AS (
    SELECT household_id, bank_source, local_currency,
        count(*) FILTER (local_date < '2022-07-01') AS n_entries,
        max(local_date) FILTER (local_date < '2022-07-01') AS last_date
    FROM ledger_entries
    GROUP BY ALL
)
SELECT c.*, local_balance, sgd_amount, sgd_spot_rate, sgd_fx_gain_loss
FROM counts AS c
JOIN sgd_cash_balances AS b ON b.household_id = c.household_id AND b.bank_source = c.bank_source
    AND b.local_currency IS NOT DISTINCT FROM c.local_currency
WHERE local_date = '2022-06-30'
