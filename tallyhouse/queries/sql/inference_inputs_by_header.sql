WITH records AS (
    SELECT *,
        CASE
            WHEN layout IN ('b01', 'b02') THEN ['beschreibung']
            WHEN layout = 'b04' THEN ['reason_for_payment']
            WHEN layout = 'b05' THEN ['payment_reference', 'payee', 'account_number']
            WHEN layout IN ('b09', 'b25') THEN ['target_name']
            WHEN layout = 'b10' THEN ['details']
            WHEN layout = 'b14' THEN ['remarks']
            WHEN layout = 'b16' THEN ['transaction_ref1', 'transaction_ref2', 'transaction_ref3']
            WHEN layout = 'b22' THEN ['transaction_description']
            ELSE ['description']
        END AS described_by,
        coalesce(
            header[list_position(header, 'local_amount')],
            list_filter(header, lambda name: regexp_matches(name, 'amount|debit|credit'))[1]
        ) AS amount_column
    FROM export_records JOIN export_headers USING (file_id)
    WHERE record_no > 0 AND list_contains(header, 'category')
)
SELECT file_id, record_no,
    {trim: array_to_string(
        list_transform(described_by, lambda name: {fold: fields[list_position(header, name)]}), ' '
    )} AS description,
    amount_column, coalesce({number: fields[list_position(header, amount_column)]}, 0) AS local_amount
FROM records
WHERE {blank: fields[list_position(header, 'category')]}
