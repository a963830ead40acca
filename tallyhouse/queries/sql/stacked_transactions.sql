SELECT entry_id, household_id, bank_source, local_date, local_currency, local_amount, category,
    category2, category3, fixed_vs_variable, description,
    reporting_currency AS translated_currency, amount AS translated_amount
FROM translated_entries
WHERE reporting_currency IN ('SGD', 'EUR')
