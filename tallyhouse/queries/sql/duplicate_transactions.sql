SELECT min(entry_id) AS first_entry_id, household_id, bank_source, local_date, local_currency,
    local_amount, description, count(*) AS n_entries, count(DISTINCT loaded_at) AS n_loads,
    {cents: local_amount * (count(*) - 1)} AS excess_amount
FROM (SELECT * REPLACE ({fold: description} AS description) FROM ledger_entries)
WHERE local_date IS NOT NULL AND local_amount IS NOT NULL
GROUP BY household_id, bank_source, local_date, local_currency, local_amount, description
HAVING count(*) > 1
