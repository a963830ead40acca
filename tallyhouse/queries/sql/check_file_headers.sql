SELECT file_id, household_id, layout, coalesce(len(header), 0)::INT AS n_columns,
    list_position(header, category_cell)::INT AS category_position,
    CASE
        WHEN header IS NULL THEN 'unreadable'
        WHEN category_position IS NULL THEN 'no_category'
        WHEN header = names THEN 'ok'
        WHEN header[:len(names)] = names THEN 'extra_columns'
        ELSE 'mismatch'
    END AS status
FROM statement_files JOIN statement_layouts USING (layout) LEFT JOIN export_headers USING (file_id)
