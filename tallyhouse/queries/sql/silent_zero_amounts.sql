WITH single_cells AS (
    SELECT *, unnest([
        'debit', 'credit', 'debit_amount', 'credit_amount', 'paid_out_sgd', 'paid_in_sgd',
        'withdrawal', 'deposit'
    ]) AS cell_name
    FROM statement_outcomes
    WHERE layout IN ('b10', 'b16', 'b19', 'b22') AND outcome = 'booked'
)
SELECT row_id, cell_name, household_id, bank_source, local_date, cell[cell_name] AS actual_value,
    local_amount AS booked_amount
FROM single_cells
WHERE actual_value IS NOT NULL AND {number: actual_value} IS NULL
