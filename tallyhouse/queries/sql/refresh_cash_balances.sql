WITH early_entries AS (
    SELECT * FROM ledger_entries WHERE loaded_at < '2022-06-01'
), earlier AS (
    WITH ledger_entries AS (SELECT * FROM early_entries)
    SELECT * FROM ({whole: sgd_cash_balances}) WHERE local_date < '2022-06-01'
)
SELECT n.household_id, n.local_date, n.bank_source, n.local_currency,
    if(o.local_date IS NULL, 'insert', 'update') AS change, o.local_balance AS old_local_balance,
    n.local_balance, n.sgd_amount, n.sgd_spot_rate, n.sgd_fx_gain_loss
FROM sgd_cash_balances AS n
LEFT JOIN earlier AS o ON n.household_id = o.household_id AND n.local_date = o.local_date
    AND n.bank_source = o.bank_source AND n.local_currency IS NOT DISTINCT FROM o.local_currency
WHERE o.local_date IS NULL OR n.local_balance IS DISTINCT FROM o.local_balance
    OR n.sgd_amount IS DISTINCT FROM o.sgd_amount OR n.sgd_spot_rate IS DISTINCT FROM o.sgd_spot_rate
