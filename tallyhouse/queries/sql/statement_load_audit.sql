SELECT household_id, layout, count(*) AS n_rows,
    count(*) FILTER (outcome = 'filtered') AS n_filtered,
    count(*) FILTER (outcome = 'unreadable_date') AS n_bad_date,
    count(*) FILTER (outcome = 'unreadable_amount') AS n_bad_amount,
    count(*) FILTER (outcome = 'booked') AS n_booked,
    count(*) FILTER (outcome = 'booked' AND local_date IS NULL) AS n_null_date,
    count(*) FILTER (outcome = 'booked' AND local_amount IS NULL) AS n_null_amount,
    count(*) FILTER (row_id IN (SELECT row_id FROM mirror_card_repayments)) AS n_mirrored
FROM statement_outcomes
GROUP BY household_id, layout
