-- Each raw row read as a transaction, and what becomes of it.
WITH texts AS (
    SELECT *,
        CASE
            WHEN layout IN ('b01', 'b02') THEN replace(cell['betrag'], ',', '.')
            WHEN layout = 'b03' THEN replace(replace(cell['amount'], '.', ''), ',', '.')
            WHEN layout = 'b04' THEN replace(cell['payment_currency_amount'], ',', '.')
            WHEN layout = 'b05' THEN cell['amount_eur']
            WHEN layout = 'b07' THEN translate(cell['credit'], ', ', '.')
            WHEN layout = 'b09' THEN cell['target_amount_after_fees']
            WHEN layout = 'b10' THEN cell['credit']
            WHEN layout = 'b11' THEN cell['paid_in_eur']
            WHEN layout = 'b16' THEN cell['credit_amount']
            WHEN layout = 'b18' THEN cell['sgd']
            WHEN layout = 'b19' THEN cell['paid_in_sgd']
            WHEN layout = 'b21' AND right(cell['sgd_amount'], 3) IN (' DR', ' CR')
                THEN regexp_replace(cell['sgd_amount'], '[^0-9.]', '', 'g')
            WHEN layout = 'b22' THEN cell['deposit']
            WHEN layout = 'b23' THEN cell['transaction_amount_local']
            WHEN layout = 'b25' THEN cell['source_amount_after_fees']
            ELSE cell['amount']
        END AS amount_text,
        CASE layout
            WHEN 'b07' THEN translate(cell['debit'], ', ', '.')
            WHEN 'b10' THEN cell['debit']
            WHEN 'b11' THEN cell['paid_out_eur']
            WHEN 'b16' THEN cell['debit_amount']
            WHEN 'b19' THEN cell['paid_out_sgd']
            WHEN 'b22' THEN cell['withdrawal']
        END AS debit_text
    FROM statement_cells
), numbers AS (
    SELECT *, {number: amount_text} AS amount, {number: debit_text} AS debit FROM texts
)
SELECT row_id, household_id, layout, cells, cell, bank_source, category,
    if(layout = 'b14', last_day(numbers.local_date), numbers.local_date) AS local_date,
    if(layout = 'b13', cell['currency'], currency) AS local_currency,
    CASE
        WHEN layout IN ('b01', 'b02', 'b23') THEN -amount
        WHEN layout = 'b07' THEN coalesce(amount, 0) + coalesce(debit, 0)
        WHEN layout IN ('b10', 'b11', 'b16', 'b19', 'b22')
            THEN coalesce(amount, 0) - coalesce(debit, 0)
        WHEN layout IN ('b09', 'b25')
            THEN CASE lower(cell['direction']) WHEN 'in' THEN amount WHEN 'out' THEN -amount END
        WHEN layout = 'b21' AND cell['sgd_amount'] LIKE '% DR' THEN -amount
        ELSE amount
    END + 0.0 AS local_amount,
    CASE
        WHEN layout IN ('b01', 'b02') THEN cell['beschreibung']
        WHEN layout = 'b03' THEN {trim: cell['description']}
        WHEN layout = 'b04' THEN {trim: cell['reason_for_payment']}
        WHEN layout = 'b05' THEN
            {trim: concat(cell['payment_reference'], ' ', cell['payee'], ' ', cell['account_number'])}
        WHEN layout IN ('b09', 'b25') THEN cell['target_name']
        WHEN layout = 'b10' THEN cell['details']
        WHEN layout = 'b14' THEN cell['remarks']
        WHEN layout = 'b16' THEN concat(
            cell['transaction_ref1'], ' ', cell['transaction_ref2'], ' ', cell['transaction_ref3'])
        WHEN layout = 'b22' THEN cell['transaction_description']
        ELSE cell['description']
    END AS description,
    CASE
        WHEN layout = 'b03' AND cell['processed_on'] IS NULL THEN 'filtered'
        WHEN layout = 'b04' AND cell['voucher_date'] IS NULL THEN 'filtered'
        WHEN layout IN ('b06', 'b08', 'b24') AND upper(cell['currency']) IS DISTINCT FROM currency
            THEN 'filtered'
        WHEN layout = 'b09' AND upper(cell['target_currency']) IS DISTINCT FROM 'HKD' THEN 'filtered'
        WHEN layout = 'b25' AND upper(cell['source_currency']) IS DISTINCT FROM 'USD' THEN 'filtered'
        WHEN date_text IS NOT NULL AND numbers.local_date IS NULL THEN 'unreadable_date'
        WHEN layout NOT IN ('b07', 'b11', 'b21') THEN 'booked'
        WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'unreadable_amount'
        WHEN debit_text IS NOT NULL AND debit IS NULL THEN 'unreadable_amount'
        ELSE 'booked'
    END AS outcome
FROM numbers
