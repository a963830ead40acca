SELECT layout, row_id, household_id, bank_source, local_date, local_currency, local_amount,
    category, description
FROM statement_outcomes
WHERE outcome = 'booked'
