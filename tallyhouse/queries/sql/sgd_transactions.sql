SELECT entry_id, household_id, bank_source, local_date, local_currency, local_amount,
    reporting_currency AS sgd_currency, category, category2, category3, fixed_vs_variable,
    description, exchange_rate, amount AS sgd_amount
FROM translated_entries
WHERE reporting_currency = 'SGD'
