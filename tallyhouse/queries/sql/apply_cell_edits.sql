WITH winners AS (
    SELECT * FROM cell_edits
    QUALIFY row_number() OVER (PARTITION BY row_id, cell_name ORDER BY edited_at DESC, edit_id DESC) = 1
), single_cells AS (
    SELECT row_id, household_id, layout, cells, unnest(names) AS cell_name,
        generate_subscripts(names, 1) AS place
    FROM statement_rows JOIN statement_layouts USING (layout)
)
SELECT row_id, household_id, layout,
    list(if(edit_id IS NULL, cells[place], new_value) ORDER BY place) AS cells,
    count(edit_id)::INT AS n_cells_edited
FROM single_cells LEFT JOIN winners USING (row_id, cell_name)
GROUP BY row_id, household_id, layout
