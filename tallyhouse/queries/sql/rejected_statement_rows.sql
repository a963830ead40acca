SELECT row_id, household_id, layout, cells, outcome AS reason
FROM statement_outcomes
WHERE outcome LIKE 'unreadable%'
