WITH lines AS (
    SELECT row_id, household_id, layout, local_currency, local_amount,
        {number: coalesce(
            cell['running_balance'], cell['account_balance'], cell['balance'],
            cell['available_balance']
        )} AS stated
    FROM statement_outcomes
    WHERE outcome = 'booked'
), linked AS (
    SELECT *, max(if(stated IS NULL, NULL, row_id)) OVER (
        PARTITION BY household_id, layout, local_currency ORDER BY row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_row_id
    FROM lines
), stretches AS (
    SELECT *, fsum(coalesce(local_amount, 0)) OVER (PARTITION BY previous_row_id) AS moved FROM linked
)
SELECT s.row_id, s.household_id, s.layout, s.local_currency, previous_row_id,
    s.stated AS stated_balance, {cents: earlier.stated + moved} AS expected_balance,
    {cents: s.stated - expected_balance} AS difference
FROM stretches AS s JOIN lines AS earlier ON earlier.row_id = previous_row_id
WHERE difference != 0
