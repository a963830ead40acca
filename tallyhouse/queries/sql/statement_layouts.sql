-- Each layout's account, currency, date cell, date pattern and cells in order.
SELECT * REPLACE (regexp_split_to_array(names, '\s+') AS names),
    if(layout IN ('b11', 'b19'), 'category2', 'category') AS category_cell
FROM (VALUES
    ('b01', 'arvel_points-cc', 'EUR', 'datum', 'd/M/yyyy',
        'datum beschreibung betrag weitere_details erscheint_auf_ihrer_abrechnung_als adresse
        stadt plz land betreff category'),
    ('b02', 'arvel_coral-cc', 'EUR', 'datum', 'd/M/yyyy',
        'datum beschreibung betrag weitere_details erscheint_auf_ihrer_abrechnung_als adresse
        stadt plz land betreff category'),
    ('b03', 'sky&rail-cc', 'EUR', 'authorised_on', 'd.M.yyyy',
        'authorised_on processed_on amount currency description payment_type status
        amount_in_foreign_currency foreign_currency exchange_rate category'),
    ('b04', 'sky&rail-plus-cc', 'EUR', 'voucher_date', 'M/d/yyyy',
        'voucher_date date_of_receipt reason_for_payment foreign_currency foreign_currency_amount
        exchange_rate payment_currency_amount payment_currency category'),
    ('b05', 'nubrik', 'EUR', 'date', 'd/M/yyyy',
        'date payee account_number transaction_type payment_reference amount_eur
        amount_foreign_currency type_foreign_currency exchange_rate category'),
    ('b06', 'fernwa-eur', 'EUR', 'date', 'd-M-yyyy',
        'id date amount currency description payment_reference running_balance exchange_from
        exchange_to exchange_rate total_fees payer_name payee_name payee_account_number merchant
        card_last_four_digits card_holder_full_name attachment note exchange_to_amount category'),
    ('b07', 'halvic-fr', 'EUR', 'operation', 'd/M/yyyy',
        'operation valeur description debit credit category og_amt_sgd'),
    ('b08', 'fernwa-gbp', 'GBP', 'date', 'd-M-yyyy',
        'id date amount currency description payment_reference running_balance exchange_from
        exchange_to exchange_rate total_fees payer_name payee_name payee_account_number merchant
        card_last_four_digits card_holder_full_name attachment note exchange_to_amount category'),
    ('b09', 'fernwa-hkd', 'HKD', 'created_on', 'yyyy-M-d H:m:s',
        'id status direction created_on finished_on source_fee_amount source_fee_currency
        target_fee_amount target_fee_currency source_name source_amount_after_fees source_currency
        target_name target_amount_after_fees target_currency exchange_rate reference batch
        created_by category'),
    ('b10', 'lumsan', 'HKD', 'date_ddmmyyyy', 'd/M/yyyy',
        'date_ddmmyyyy details debit credit account_balance category'),
    ('b11', 'orbiq-eur', 'EUR', 'completed_date', 'MMM d, yyyy',
        'completed_date description paid_out_eur paid_in_eur category2'),
    ('b12', 'orbiq-eur', 'EUR', 'started_date', 'd/M/yyyy H:m',
        'type product started_date completed_date description amount fee currency state balance
        category'),
    ('b13', 'orbiq-other', NULL, 'started_date', 'd/M/yyyy H:m',
        'type product started_date completed_date description amount fee currency state balance
        category'),
    ('b14', 'manual-sgd', 'SGD', 'yyyymm', 'yyyy-M',
        'yyyymm amount category remarks'),
    ('b15', 'corvin-cc', 'SGD', 'transaction_date', 'd/M/yyyy',
        'transaction_date description amount category'),
    ('b16', 'dunmar', 'SGD', 'transaction_date', 'd-MMM-yy',
        'transaction_date reference debit_amount credit_amount transaction_ref1 transaction_ref2
        transaction_ref3 category'),
    ('b17', 'halvic-cc', 'SGD', 'date', 'd/M/yyyy',
        'date description amount category'),
    ('b18', 'ostrec', 'SGD', 'transaction_date', 'd/M/yyyy',
        'transaction_date description sgd category'),
    ('b19', 'orbiq-sgd', 'SGD', 'completed_date', 'MMM d, yyyy',
        'completed_date description paid_out_sgd paid_in_sgd category2'),
    ('b20', 'orbiq-sgd', 'SGD', 'started_date', 'd/M/yyyy H:m',
        'type product started_date completed_date description amount fee currency state balance
        category'),
    ('b21', 'selwic-cc', 'SGD', 'date', 'd/M/yyyy',
        'date description sgd_amount category'),
    ('b22', 'umbrin', 'SGD', 'transaction_date', 'd-MMM-yy',
        'transaction_date transaction_description withdrawal deposit available_balance category'),
    ('b23', 'umbrin-cc', 'SGD', 'transaction_date', 'd-MMM-yy',
        'transaction_date posting_date description foreign_currency_type
        transaction_amount_foreign local_currency_type transaction_amount_local category'),
    ('b24', 'fernwa-sgd', 'SGD', 'date', 'd/M/yyyy',
        'id date date_time amount currency description payment_reference running_balance
        exchange_from exchange_to exchange_rate total_fees payer_name payee_name
        payee_account_number merchant card_last_four_digits card_holder_full_name attachment note
        traded_asset_id_type traded_asset_id_value traded_units trade_side
        asset_base_currency_unit_price_amount asset_base_currency_unit_price_currency
        settlement_currency_unit_price_amount settlement_currency_unit_price_currency
        effective_trade_rate exchange_to_amount category'),
    ('b25', 'fernwa-usd', 'USD', 'created_on', 'yyyy-M-d H:m:s',
        'id status direction created_on finished_on source_fee_amount source_fee_currency
        target_fee_amount target_fee_currency source_name source_amount_after_fees source_currency
        target_name target_amount_after_fees target_currency exchange_rate reference batch
        category')
) AS t(layout, bank_source, currency, date_cell, date_pattern, names)
