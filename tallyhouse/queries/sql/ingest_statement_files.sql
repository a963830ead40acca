SELECT file_id, record_no, household_id, layout, len(fields)::INT AS n_fields,
    list_resize(fields, len(names)) AS cells
FROM export_records JOIN statement_layouts USING (layout)
WHERE record_no > 0
