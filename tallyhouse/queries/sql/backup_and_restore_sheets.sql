SELECT row_id, household_id, layout,
    list_transform(cells, lambda cell: nullif(cell, ''))[
        :coalesce(list_max(list_transform(cells, lambda cell, place: if(cell != '', place, 0))), 0)
    ] AS cells
FROM statement_rows
