SELECT row_id, household_id, layout, {fold: description} AS description,
    coalesce(local_amount, 0) AS local_amount
FROM statement_outcomes
WHERE layout IN ('b02', 'b04', 'b05', 'b16', 'b22', 'b23') AND {blank: category}
