WITH rates AS (
    SELECT line_no, local_date, 1::BIGINT AS sgd, 1 / sgd_per_unit AS exchange_rate, currency
    FROM rate_sheet_cells
    WHERE sgd_per_unit != 0
)
SELECT * FROM rates
UNION ALL
SELECT * REPLACE (DATE '2022-07-01' AS local_date) FROM rates WHERE rates.local_date = '2022-06-30'
